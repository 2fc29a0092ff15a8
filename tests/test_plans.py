"""Physical plans keep the work distributed."""

from roadwatch.plans import accidents, reports, words


def plan_lines(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def single_partition_inputs(lines):
    """For each single-partition exchange, the operator right below it."""
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = next(x for x in lines[i + 1:] if "HashAggregate" in x or "Window" in x or "Exchange" in x
                         or "TakeOrdered" in x or "Scan" in x)
            out.append(below.strip())
    return out


def test_lateness_moves_only_bucket_maxima_to_one_task(spark, sf001):
    inputs = single_partition_inputs(plan_lines(reports.event_time_reports(spark, sf001)))
    assert inputs, "expected the bucket carry window"
    assert all("HashAggregate(keys=[_b" in x for x in inputs), inputs


def test_running_counts_and_count_windows_have_no_single_partition(spark, sf001):
    for df in (words.running_word_count(spark, sf001), accidents.count_window(spark, sf001),
               accidents.accident_episodes(spark, sf001)):
        assert not single_partition_inputs(plan_lines(df))


def scans(lines):
    return [x for x in lines if "FileScan parquet" in x]


def test_filters_reach_the_scan(spark, sf001):
    from roadwatch.plans import reports as rp

    zone = scans(plan_lines(rp.zone_reports(spark, sf001)))
    assert zone and all("GreaterThanOrEqual(seg,52)" in x and "LessThanOrEqual(seg,56)" in x for x in zone)
    stops = scans(plan_lines(accidents.stationary_by_location(spark, sf001)))
    assert stops and all("EqualTo(spd,0)" in x for x in stops)


def test_alerts_read_only_the_columns_they_use(spark, sf001):
    for x in scans(plan_lines(accidents.accident_alerts_sliding(spark, sf001))):
        schema = x.split("ReadSchema: ")[1]
        assert "lane" not in schema and "received_at" not in schema
