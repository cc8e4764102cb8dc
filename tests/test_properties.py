"""Properties on the sf0.01 tables and on generated input."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from staybook.operators import cleaning, metrics, pairing
from staybook.sources.csv_lines import csv_fields
from staybook.sources.logs import read_log
from tests.conftest import data_dir


def silver(spark, partitions=None):
    src = data_dir("sf0.01")
    i, o = read_log(spark, src, "intakes"), read_log(spark, src, "outcomes")
    if partitions:
        i, o = i.repartition(partitions), o.repartition(partitions)
    return cleaning.silver_intakes(i), cleaning.silver_outcomes(o)


def test_no_event_is_used_twice(spark):
    si, so = silver(spark)
    stays = pairing.animal_stays(si, so)
    assert stays.groupBy("animal_id", "intake_date").count().where("count > 1").count() == 0
    assert stays.groupBy("animal_id", "outcome_date").count().where("count > 1").count() == 0
    assert stays.where(F.col("length_of_stay") < 0).count() == 0


def test_stays_do_not_depend_on_partitioning(spark):
    a = pairing.animal_stays(*silver(spark, 1)).select("animal_id", "intake_date", "outcome_date")
    b = pairing.animal_stays(*silver(spark, 7)).select("animal_id", "intake_date", "outcome_date")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_running_total_ends_at_intakes_minus_outcomes(spark):
    si, so = silver(spark)
    cap = metrics.capacity_trends(si, so).collect()
    assert cap[-1].cumulative_net_change == si.count() - so.count()
    assert sum(r.intakes for r in cap) == si.count()
    assert sum(r.outcomes for r in cap) == so.count()


def test_csv_fields_round_trip_generated_lines(spark):
    rng = random.Random(11)
    alphabet = ['a', 'B', ' ', ',', '"', 'é', '1', '/', "'"]
    rows = []
    for k in range(400):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 8))]
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        rows.append((k, buf.getvalue(), fields))
    df = spark.createDataFrame([(k, line) for k, line, _ in rows], "k int, line string")
    got = {r.k: r.f for r in df.select("k", csv_fields(F.col("line"), tokens=()).alias("f")).collect()}
    for k, line, fields in rows:
        if fields == [""]:
            continue  # a single empty field writes an empty line, which readers treat as blank
        assert got[k] == fields, (line, fields, got[k])


def test_approximate_threshold_rank_is_within_error(spark):
    import math

    from staybook.operators import analyses

    si, so = silver(spark)
    stays = pairing.animal_stays(si, so)
    row = analyses.stay_percentile_approx(stays, 0.95, 0.01).first()
    lengths = sorted(r[0] for r in stays.select("length_of_stay").collect())
    n = len(lengths)
    ranks = [i + 1 for i, v in enumerate(lengths) if v == row.threshold]
    target = math.ceil(0.95 * n)
    assert row.stays == n and ranks
    assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_estimate_within_two_percent(spark):
    from staybook.operators import analyses
    from staybook.sources.logs import read_raw_logs

    i, o = read_raw_logs(spark, data_dir("sf0.1"))
    ids = i.select("animal_id").unionByName(o.select("animal_id"))
    exact = ids.agg(F.count_distinct("animal_id")).first()[0]
    estimate = analyses.distinct_estimate(ids, "animal_id").first()[0]
    assert abs(estimate - exact) <= 0.02 * exact
    few = ids.orderBy(F.col("animal_id").asc_nulls_last()).limit(500)
    small = analyses.distinct_estimate(few, "animal_id").first()[0]
    assert small == few.agg(F.count_distinct("animal_id")).first()[0]
