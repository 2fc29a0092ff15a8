"""Raw feed text files and the console sink."""
from roadwatch.sources.text import lines_from_strings, text_files
from roadwatch.operators import text as tx


def test_literal_lines(spark):
    df = lines_from_strings(spark, ["to be or not to be"])
    assert dict(tx.word_count(tx.tokens(df)).collect()) == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_word_count_stream_prints_updates(spark, scratch, capsys):
    from datetime import datetime, timezone

    from roadwatch.schema import TEXT_LINES_SCHEMA
    from roadwatch.streaming.jobs import run, start_word_count

    landing = f"{scratch}/landing"
    spark.createDataFrame([(1, 1, 1, datetime.fromtimestamp(0, tz=timezone.utc), "a a b")],
                          TEXT_LINES_SCHEMA).coalesce(1).write.parquet(landing)
    run(start_word_count(spark, landing, f"{scratch}/out", f"{scratch}/chk", print_updates=True))
    out = capsys.readouterr().out
    assert "|a   |2    |" in out and "|b   |1    |" in out
