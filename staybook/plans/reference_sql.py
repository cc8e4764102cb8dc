"""DuckDB SQL stating what the jobs return.

The queries run over views named ``intakes``, ``outcomes`` and ``export_lines``
(the raw Parquet tables).  They restate each job in plain SQL, independently of
the Spark plans; the test suite runs both and compares the results.  Jobs that
start from the cleaned logs or the stays read them as the further views
``cleaned_intakes``, ``cleaned_outcomes`` and ``paired_stays``.

Shared building blocks are common table expressions; each entry of
``QUERIES`` is a complete statement.
"""

from __future__ import annotations

from staybook.shelter import (
    AGE_GROUPS,
    INTAKE_COLUMNS,
    INTAKE_TYPES,
    NULL_TOKENS,
    OUTCOME_COLUMNS,
    OUTCOME_TYPES,
    SILVER_ROW_BAND,
)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


_TOKENS = _in_list(NULL_TOKENS)


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END AS {col}"


BRONZE_INTAKES_CTE = "bronze_intakes AS (SELECT " + ", ".join(_nulled(c) for c in INTAKE_COLUMNS) + " FROM intakes)"
BRONZE_OUTCOMES_CTE = "bronze_outcomes AS (SELECT " + ", ".join(_nulled(c) for c in OUTCOME_COLUMNS) + " FROM outcomes)"


# The cleaned logs and the stays come as relations; they are tested by hand-made rows.
SILVER_INTAKES_CTE = f"{BRONZE_INTAKES_CTE},\nsilver_intakes AS (SELECT * FROM cleaned_intakes)"
SILVER_OUTCOMES_CTE = f"{BRONZE_OUTCOMES_CTE},\nsilver_outcomes AS (SELECT * FROM cleaned_outcomes)"
SILVER_CTE = f"{SILVER_INTAKES_CTE},\n{SILVER_OUTCOMES_CTE}"
STAYS_CTE = f"{SILVER_CTE},\nstays AS (SELECT * FROM paired_stays)"

ADOPTION_METRICS_BODY = """adoption_metrics AS (
    SELECT animal_type, breed_standardized, count(*) AS total_stays,
           CAST(count(*) FILTER (WHERE outcome_type = 'Adoption') AS BIGINT) AS adoptions,
           round(count(*) FILTER (WHERE outcome_type = 'Adoption') / count(*), 3) AS adoption_rate,
           round(avg(CASE WHEN outcome_type = 'Adoption' THEN length_of_stay END), 1) AS avg_days_to_adoption
    FROM stays WHERE animal_type IN ('Dog', 'Cat')
    GROUP BY animal_type, breed_standardized HAVING count(*) >= 10
)"""
ADOPTION_METRICS_CTE = f"{STAYS_CTE},\n{ADOPTION_METRICS_BODY}"

LONG_STAYS_CTE = f"""{STAYS_CTE},
long_stays AS (
    SELECT animal_id, animal_type, breed_standardized, age_group, intake_date, outcome_date,
           outcome_type, length_of_stay
    FROM stays WHERE length_of_stay >= 70
)"""

# Every event is a row with a 1 on its side, so both logs are summed in one go.
NET_FLOW_BODY = """event_months AS (
    SELECT date_trunc('month', intake_date) AS day, 1 AS came, 0 AS went FROM silver_intakes
    UNION ALL SELECT date_trunc('month', outcome_date), 0, 1 FROM silver_outcomes
),
net_flow AS (
    SELECT CAST(day AS DATE) AS month, CAST(sum(came) AS BIGINT) AS intakes, CAST(sum(went) AS BIGINT) AS outcomes,
           CAST(sum(came - went) AS BIGINT) AS net_flow
    FROM event_months GROUP BY day
),
capacity AS (
    SELECT n.*, (SELECT CAST(sum(e.net_flow) AS BIGINT) FROM net_flow e WHERE n.month IS NULL OR e.month <= n.month) AS cumulative_net_change
    FROM net_flow n
)"""
MONTHLY_CTE = f"{SILVER_CTE},\n{NET_FLOW_BODY}"

ENTITY_COUNTS_CTE = f"""{SILVER_CTE},
entity_counts AS (
    SELECT animal_id, count(*) FILTER (WHERE side = 'i') AS n_intakes,
           count(*) FILTER (WHERE side = 'o') AS n_outcomes,
           count(*) FILTER (WHERE side = 'i') - count(*) FILTER (WHERE side = 'o') AS difference
    FROM (SELECT animal_id, 'i' AS side FROM silver_intakes
          UNION ALL SELECT animal_id, 'o' AS side FROM silver_outcomes)
    WHERE animal_id IS NOT NULL GROUP BY animal_id
)"""

TIMELINE_CTE = f"""{SILVER_CTE},
timeline AS (
    SELECT animal_id, day, count(*) FILTER (WHERE side = 'i') AS n_in,
           count(*) FILTER (WHERE side = 'o') AS n_out
    FROM (SELECT animal_id, intake_date AS day, 'i' AS side FROM silver_intakes
          UNION ALL SELECT animal_id, outcome_date AS day, 'o' AS side FROM silver_outcomes)
    WHERE animal_id IS NOT NULL AND day IS NOT NULL GROUP BY animal_id, day
)"""

ADOPTION_METRICS_SQL = f"WITH {ADOPTION_METRICS_CTE} SELECT * FROM adoption_metrics ORDER BY total_stays DESC"
LONG_STAY_ANIMALS_SQL = f"WITH {LONG_STAYS_CTE} SELECT * FROM long_stays ORDER BY length_of_stay DESC"
CAPACITY_TRENDS_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM capacity ORDER BY month NULLS LAST"
MONTHLY_NET_FLOW_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM net_flow"

MONTHLY_EVENT_COUNTS_SQL = f"""WITH {SILVER_CTE}
SELECT 'silver_intakes' AS relation, CAST(date_trunc('month', intake_date) AS DATE) AS month, count(*) AS events
FROM silver_intakes GROUP BY 2
UNION ALL
SELECT 'silver_outcomes', CAST(date_trunc('month', outcome_date) AS DATE), count(*)
FROM silver_outcomes GROUP BY 2"""

EVENT_SEQUENCE_SQL = f"""WITH {SILVER_INTAKES_CTE}
SELECT animal_id,
       row_number() OVER (PARTITION BY animal_id ORDER BY intake_date NULLS LAST) AS intake_seq,
       intake_date
FROM silver_intakes"""

ASOF_NEXT_OUTCOME_SQL = f"""WITH {SILVER_CTE}
SELECT i.animal_id, i.intake_date, min(o.outcome_date) AS outcome_date,
       CAST(min(o.outcome_date) - i.intake_date AS BIGINT) AS gap_days
FROM (SELECT animal_id, intake_date, row_number() OVER () AS rid FROM silver_intakes
      WHERE animal_id IS NOT NULL AND intake_date IS NOT NULL) i
JOIN (SELECT DISTINCT animal_id, outcome_date FROM silver_outcomes
      WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL) o
  ON i.animal_id = o.animal_id AND o.outcome_date >= i.intake_date
GROUP BY i.rid, i.animal_id, i.intake_date"""

ASOF_PRIOR_INTAKE_SQL = f"""WITH {SILVER_CTE}
SELECT o.animal_id, o.outcome_date, max(i.intake_date) AS intake_date,
       CAST(o.outcome_date - max(i.intake_date) AS BIGINT) AS gap_days
FROM (SELECT animal_id, outcome_date, row_number() OVER () AS rid FROM silver_outcomes
      WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL) o
JOIN (SELECT DISTINCT animal_id, intake_date FROM silver_intakes
      WHERE animal_id IS NOT NULL AND intake_date IS NOT NULL) i
  ON i.animal_id = o.animal_id AND i.intake_date <= o.outcome_date
GROUP BY o.rid, o.animal_id, o.outcome_date"""

SAME_DAY_AMBIGUITIES_SQL = f"""WITH {TIMELINE_CTE}
SELECT animal_id, day AS event_date, n_in AS intakes, n_out AS outcomes
FROM timeline WHERE n_in >= 2 OR n_out >= 2"""

CHECK_NOT_NULL_SQL = f"WITH {SILVER_INTAKES_CTE} SELECT * FROM silver_intakes WHERE animal_id IS NULL"
CHECK_UNIQUE_SQL = f"""WITH {MONTHLY_CTE}
SELECT month, count(*) AS n_records FROM capacity WHERE month IS NOT NULL GROUP BY month HAVING count(*) > 1"""
CHECK_UNIQUE_COMBINATION_SQL = f"""WITH {STAYS_CTE}
SELECT animal_id, intake_date, count(*) AS n_records FROM stays GROUP BY animal_id, intake_date HAVING count(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = f"""WITH {SILVER_INTAKES_CTE}
SELECT intake_type AS value, count(*) AS n_records FROM silver_intakes
WHERE intake_type IS NOT NULL AND intake_type NOT IN {_in_list(INTAKE_TYPES)} GROUP BY intake_type"""
CHECK_IN_SET_SQL = f"""WITH {SILVER_OUTCOMES_CTE}
SELECT animal_id, animal_type, age_upon_outcome, age_group FROM silver_outcomes
WHERE age_group IS NULL OR age_group NOT IN {_in_list(AGE_GROUPS)}"""
CHECK_RANGE_SQL = f"""WITH {SILVER_INTAKES_CTE}
SELECT animal_id, age_upon_intake, age_in_days FROM silver_intakes WHERE age_in_days < 0"""
CHECK_ROW_COUNT_SQL = f"""WITH {SILVER_INTAKES_CTE}
SELECT 'silver_intakes' AS relation, count(*) AS row_count FROM silver_intakes
HAVING count(*) < {SILVER_ROW_BAND[0]} OR count(*) > {SILVER_ROW_BAND[1]}"""
CHECK_NO_MONTH_GAPS_SQL = f"""WITH {MONTHLY_CTE}
SELECT * FROM (
    SELECT count(*) AS actual_months,
           CAST(12 * (year(max(month)) - year(min(month))) + (month(max(month)) - month(min(month))) + 1 AS BIGINT) AS expected_months
    FROM capacity) WHERE actual_months != expected_months"""
WORST_VIOLATIONS_SQL = f"""WITH {STAYS_CTE}
SELECT *, count(*) OVER () AS negatives FROM stays WHERE length_of_stay < 0
ORDER BY length_of_stay LIMIT 20"""

RELIABLE_SEGMENTS_SQL = f"""WITH {ADOPTION_METRICS_CTE}
SELECT * FROM adoption_metrics WHERE animal_type = 'Dog' AND total_stays >= 50 ORDER BY adoption_rate DESC"""
FILTER_OPTIONS_SQL = f"""WITH {LONG_STAYS_CTE}
SELECT * FROM (SELECT DISTINCT 'animal_type' AS field, animal_type AS value FROM long_stays
               UNION SELECT DISTINCT 'outcome_type', outcome_type FROM long_stays)
ORDER BY field, value NULLS LAST"""
LONG_STAY_SLICE_SQL = f"""WITH {LONG_STAYS_CTE}
SELECT * FROM long_stays WHERE animal_type IS NOT NULL AND outcome_type IS NOT NULL
ORDER BY length_of_stay DESC"""
CAPACITY_UNPIVOT_SQL = f"""WITH {MONTHLY_CTE}
SELECT month, series, animals FROM (
    SELECT month, 'intakes' AS series, intakes AS animals FROM capacity
    UNION ALL SELECT month, 'outcomes', outcomes FROM capacity)
ORDER BY month NULLS LAST, series"""

DEDUP_EVENTS_SQL = f"""WITH {SILVER_CTE}
SELECT 'silver_intakes' AS relation, (SELECT count(*) FROM intakes) AS raw_rows,
       (SELECT count(*) FROM silver_intakes) AS silver_rows,
       (SELECT count(*) FROM intakes) - (SELECT count(*) FROM silver_intakes) AS merged_rows
UNION ALL
SELECT 'silver_outcomes', (SELECT count(*) FROM outcomes), (SELECT count(*) FROM silver_outcomes),
       (SELECT count(*) FROM outcomes) - (SELECT count(*) FROM silver_outcomes)"""

NULL_COUNTS_SQL = f"""WITH {SILVER_OUTCOMES_CTE}
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (
    UNPIVOT (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in (
        "animal_id", "animal_type", "outcome_type", "outcome_subtype", "sex_upon_outcome",
        "age_upon_outcome", "name", "color", "breed", "breed_cleaned", "age_in_days",
        "breed_standardized", "age_group", "outcome_date", "date_of_birth"))} FROM silver_outcomes)
    ON COLUMNS(*) INTO NAME column_name VALUE nulls)"""

DUPLICATE_ROWS_SQL = f"""WITH {SILVER_CTE}
SELECT 'intakes' AS relation, (SELECT count(*) FROM bronze_intakes) AS rows,
       (SELECT count(*) FROM bronze_intakes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_intakes)) AS duplicate_rows
UNION ALL SELECT 'outcomes', (SELECT count(*) FROM bronze_outcomes),
       (SELECT count(*) FROM bronze_outcomes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_outcomes))
UNION ALL SELECT 'silver_intakes', (SELECT count(*) FROM silver_intakes), CAST(0 AS BIGINT)
UNION ALL SELECT 'silver_outcomes', (SELECT count(*) FROM silver_outcomes), CAST(0 AS BIGINT)"""

DUPLICATE_KEYS_SQL = f"""WITH {BRONZE_INTAKES_CTE}, {BRONZE_OUTCOMES_CTE}
SELECT 'intakes' AS relation, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT animal_id FROM bronze_intakes)) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT animal_id FROM bronze_intakes)) AS duplicate_keys
FROM bronze_intakes
UNION ALL
SELECT 'outcomes', count(*), (SELECT count(*) FROM (SELECT DISTINCT animal_id FROM bronze_outcomes)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT animal_id FROM bronze_outcomes))
FROM bronze_outcomes"""


def _value_counts_branch(table: str, relation: str, col: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, '{col}' AS column_name, {col} AS value, count(*) AS count "
        f"FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}"
    )


VALUE_COUNTS_SQL = f"""WITH {BRONZE_INTAKES_CTE}, {BRONZE_OUTCOMES_CTE}
SELECT * FROM (
{" UNION ALL ".join(
    [_value_counts_branch("bronze_intakes", "intakes", c) for c in ("breed", "intake_type", "animal_type")]
    + [_value_counts_branch("bronze_outcomes", "outcomes", c) for c in ("breed", "outcome_type", "animal_type", "outcome_subtype")]
)})
ORDER BY relation, column_name, count DESC, value"""

DISTINCT_COUNT_SQL = f"""WITH {BRONZE_INTAKES_CTE}
SELECT animal_type, count(DISTINCT breed) AS distinct_breeds FROM bronze_intakes
WHERE animal_type IN ('Dog', 'Cat') GROUP BY animal_type"""

COLUMN_AGREEMENT_SQL = f"""WITH {BRONZE_INTAKES_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE NOT coalesce(datetime = datetime2, false)) AS mismatches,
       count(*) FILTER (WHERE NOT coalesce(datetime = datetime2, false)) = 0 AS all_agree
FROM bronze_intakes"""

VOCABULARY_DIFF_SQL = f"""WITH {BRONZE_INTAKES_CTE}, {BRONZE_OUTCOMES_CTE}
SELECT * FROM (
    SELECT 'outcomes_only' AS side, breed AS value, count(*) AS count FROM bronze_outcomes
    WHERE breed IS NOT NULL AND breed NOT IN (SELECT breed FROM bronze_intakes WHERE breed IS NOT NULL) GROUP BY breed
    UNION ALL
    SELECT 'intakes_only', breed, count(*) FROM bronze_intakes
    WHERE breed IS NOT NULL AND breed NOT IN (SELECT breed FROM bronze_outcomes WHERE breed IS NOT NULL) GROUP BY breed)
ORDER BY side, count DESC, value"""

JOINT_COUNTS_SQL = f"""WITH {SILVER_CTE}
SELECT 'silver_intakes' AS relation, age_upon_intake AS age_text, age_group, count(*) AS count
FROM silver_intakes WHERE age_upon_intake IS NOT NULL AND age_group IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'silver_outcomes', age_upon_outcome, age_group, count(*)
FROM silver_outcomes WHERE age_upon_outcome IS NOT NULL AND age_group IS NOT NULL GROUP BY 2, 3"""

UNCLASSIFIED_COUNT_SQL = f"""WITH {SILVER_CTE}
SELECT 'silver_intakes' AS relation, count(*) FILTER (WHERE animal_type IN ('Dog', 'Cat') AND age_group IS NULL) AS unclassified FROM silver_intakes
UNION ALL
SELECT 'silver_outcomes', count(*) FILTER (WHERE animal_type IN ('Dog', 'Cat') AND age_group IS NULL) FROM silver_outcomes"""

LAYER_PREVIEW_SQL = f"""WITH {SILVER_INTAKES_CTE}
SELECT * FROM (
    SELECT 'bronze' AS layer, CAST(row_number() OVER (ORDER BY animal_id NULLS LAST, animal_type NULLS LAST,
           breed NULLS LAST, age_upon_intake NULLS LAST) AS INTEGER) AS position,
           animal_id, animal_type, breed, age_upon_intake FROM bronze_intakes)
WHERE position <= 30
UNION ALL
SELECT * FROM (
    SELECT 'silver' AS layer, CAST(row_number() OVER (ORDER BY animal_id NULLS LAST, animal_type NULLS LAST,
           breed NULLS LAST, age_upon_intake NULLS LAST) AS INTEGER) AS position,
           animal_id, animal_type, breed, age_upon_intake FROM silver_intakes)
WHERE position <= 30"""

ENTITY_EVENT_COUNTS_SQL = f"WITH {ENTITY_COUNTS_CTE} SELECT * FROM entity_counts"
IMBALANCE_DISTRIBUTION_SQL = f"""WITH {ENTITY_COUNTS_CTE}
SELECT difference, count(*) AS animals FROM entity_counts GROUP BY difference ORDER BY difference"""
SILVER_RECONCILIATION_SQL = f"""WITH {ENTITY_COUNTS_CTE}
SELECT count(*) AS total_ids,
       count(*) FILTER (WHERE n_intakes != n_outcomes) AS mismatched_ids,
       round(100.0 * count(*) FILTER (WHERE n_intakes != n_outcomes) / nullif(count(*), 0), 1) AS mismatched_pct,
       count(*) FILTER (WHERE n_intakes = 1 AND n_outcomes = 1) AS one_to_one_ids,
       round(100.0 * count(*) FILTER (WHERE n_intakes = 1 AND n_outcomes = 1) / nullif(count(*), 0), 1) AS one_to_one_pct
FROM entity_counts"""

STAY_VALIDATION_SQL = f"""WITH {STAYS_CTE}
SELECT count(*) AS stays, count(*) FILTER (WHERE length_of_stay < 0) AS negative_stays,
       min(length_of_stay) AS min_length, max(length_of_stay) AS max_length,
       avg(length_of_stay) AS mean_length, stddev_samp(length_of_stay) AS std_length,
       quantile_cont(length_of_stay, 0.25) AS p25, quantile_cont(length_of_stay, 0.5) AS p50,
       quantile_cont(length_of_stay, 0.75) AS p75
FROM stays"""

LONG_STAY_THRESHOLD_SQL = f"""WITH {STAYS_CTE}
SELECT 0.95::DOUBLE AS p, count(*) AS stays, quantile_cont(length_of_stay, 0.95)::DOUBLE AS threshold FROM stays"""

SEASONAL_LIFT_SQL = f"""WITH {SILVER_OUTCOMES_CTE},
monthly AS (
    SELECT CAST(date_trunc('month', outcome_date) AS DATE) AS month,
           count(*) FILTER (WHERE outcome_type = 'Adoption') AS adoptions, count(*) AS outcomes
    FROM silver_outcomes WHERE outcome_date IS NOT NULL GROUP BY 1
)
SELECT CAST(year(d.month) AS INTEGER) AS year, d.adoptions AS december_adoptions,
       (p.adoptions + n.adoptions) / 2.0 AS neighbour_mean,
       CASE WHEN (p.adoptions + n.adoptions) / 2.0 != 0
            THEN 100.0 * (d.adoptions / ((p.adoptions + n.adoptions) / 2.0) - 1) END AS lift_pct,
       d.adoptions / d.outcomes AS december_share,
       (p.adoptions + n.adoptions) / (p.outcomes + n.outcomes) AS neighbour_share
FROM monthly d
JOIN monthly p ON p.month = d.month - INTERVAL 1 MONTH
JOIN monthly n ON n.month = d.month + INTERVAL 1 MONTH
WHERE month(d.month) = 12
ORDER BY year"""

TABLE_REPLACE_SQL = "SELECT * FROM intakes"
CSV_EXPORT_SORTED_SQL = f"""WITH {BRONZE_OUTCOMES_CTE}
SELECT * FROM bronze_outcomes ORDER BY animal_id NULLS LAST, datetime NULLS LAST"""

CHECKS_SQL_ROWS = f"""WITH {ADOPTION_METRICS_CTE},
{NET_FLOW_BODY},
long_stays AS (SELECT * FROM stays WHERE length_of_stay >= 70)
SELECT relation, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
    SELECT 'silver_intakes' AS relation, 'row_count' AS "check",
           CASE WHEN count(*) < {SILVER_ROW_BAND[0]} OR count(*) > {SILVER_ROW_BAND[1]} THEN 1 ELSE 0 END AS failures FROM silver_intakes
    UNION ALL SELECT 'silver_intakes', 'not_null(animal_id)', count(*) FILTER (WHERE animal_id IS NULL) FROM silver_intakes
    UNION ALL SELECT 'silver_intakes', 'accepted(intake_type)', count(DISTINCT intake_type) FILTER (WHERE intake_type NOT IN {_in_list(INTAKE_TYPES)}) FROM silver_intakes
    UNION ALL SELECT 'silver_intakes', 'range(age_in_days)', count(*) FILTER (WHERE age_in_days < 0) FROM silver_intakes
    UNION ALL SELECT 'silver_intakes', 'in_set(age_group)', count(*) FILTER (WHERE age_group IS NOT NULL AND age_group NOT IN {_in_list(AGE_GROUPS)}) FROM silver_intakes
    UNION ALL SELECT 'silver_outcomes', 'row_count',
           CASE WHEN count(*) < {SILVER_ROW_BAND[0]} OR count(*) > {SILVER_ROW_BAND[1]} THEN 1 ELSE 0 END FROM silver_outcomes
    UNION ALL SELECT 'silver_outcomes', 'not_null(animal_id)', count(*) FILTER (WHERE animal_id IS NULL) FROM silver_outcomes
    UNION ALL SELECT 'silver_outcomes', 'accepted(outcome_type)', count(DISTINCT outcome_type) FILTER (WHERE outcome_type NOT IN {_in_list(OUTCOME_TYPES)}) FROM silver_outcomes
    UNION ALL SELECT 'silver_outcomes', 'range(age_in_days)', count(*) FILTER (WHERE age_in_days < 0) FROM silver_outcomes
    UNION ALL SELECT 'silver_outcomes', 'in_set(age_group)', count(*) FILTER (WHERE age_group IS NULL OR age_group NOT IN {_in_list(AGE_GROUPS)}) FROM silver_outcomes
    UNION ALL SELECT 'int_animal_stays', 'unique_combination(animal_id,intake_date)',
           (SELECT count(*) FROM (SELECT 1 FROM stays GROUP BY animal_id, intake_date HAVING count(*) > 1))
    UNION ALL SELECT 'int_animal_stays', 'range(length_of_stay)', count(*) FILTER (WHERE length_of_stay < 0) FROM stays
    UNION ALL SELECT 'int_animal_stays', 'not_null(animal_id)', count(*) FILTER (WHERE animal_id IS NULL) FROM stays
    UNION ALL SELECT 'int_animal_stays', 'not_null(intake_date)', count(*) FILTER (WHERE intake_date IS NULL) FROM stays
    UNION ALL SELECT 'int_animal_stays', 'not_null(outcome_date)', count(*) FILTER (WHERE outcome_date IS NULL) FROM stays
    UNION ALL SELECT 'int_animal_stays', 'accepted(outcome_type)', count(DISTINCT outcome_type) FILTER (WHERE outcome_type NOT IN {_in_list(OUTCOME_TYPES)}) FROM stays
    UNION ALL SELECT 'gold_adoption_metrics', 'range(total_stays)', count(*) FILTER (WHERE total_stays < 10) FROM adoption_metrics
    UNION ALL SELECT 'gold_adoption_metrics', 'range(adoption_rate)', count(*) FILTER (WHERE adoption_rate < 0 OR adoption_rate > 1) FROM adoption_metrics
    UNION ALL SELECT 'gold_long_stay_animals', 'range(length_of_stay)', count(*) FILTER (WHERE length_of_stay < 70) FROM long_stays
    UNION ALL SELECT 'gold_capacity_trends', 'unique(month)',
           (SELECT count(*) FROM (SELECT 1 FROM capacity WHERE month IS NOT NULL GROUP BY month HAVING count(*) > 1))
    UNION ALL SELECT 'gold_capacity_trends', 'not_null(month)', count(*) FILTER (WHERE month IS NULL) FROM capacity
    UNION ALL SELECT 'gold_capacity_trends', 'not_null(intakes)', count(*) FILTER (WHERE intakes IS NULL) FROM capacity
    UNION ALL SELECT 'gold_capacity_trends', 'not_null(outcomes)', count(*) FILTER (WHERE outcomes IS NULL) FROM capacity
    UNION ALL SELECT 'gold_capacity_trends', 'not_null(net_flow)', count(*) FILTER (WHERE net_flow IS NULL) FROM capacity
    UNION ALL SELECT 'gold_capacity_trends', 'not_null(cumulative_net_change)', count(*) FILTER (WHERE cumulative_net_change IS NULL) FROM capacity
    UNION ALL SELECT 'gold_capacity_trends', 'range(intakes)', count(*) FILTER (WHERE intakes < 0) FROM capacity
    UNION ALL SELECT 'gold_capacity_trends', 'range(outcomes)', count(*) FILTER (WHERE outcomes < 0) FROM capacity
    UNION ALL SELECT 'gold_capacity_trends', 'no_month_gaps(month)', (SELECT count(*) FROM (
        SELECT count(*) AS a, 12 * (year(max(month)) - year(min(month))) + (month(max(month)) - month(min(month))) + 1 AS e
        FROM capacity) WHERE a != e)
)"""

MEDALLION_REFRESH_SQL = f"""WITH {ADOPTION_METRICS_CTE},
{NET_FLOW_BODY}
SELECT 'silver_intakes' AS relation, (SELECT count(*) FROM silver_intakes) AS row_count
UNION ALL SELECT 'silver_outcomes', (SELECT count(*) FROM silver_outcomes)
UNION ALL SELECT 'int_animal_stays', (SELECT count(*) FROM stays)
UNION ALL SELECT 'gold_adoption_metrics', (SELECT count(*) FROM adoption_metrics)
UNION ALL SELECT 'gold_long_stay_animals', (SELECT count(*) FROM stays WHERE length_of_stay >= 70)
UNION ALL SELECT 'gold_capacity_trends', (SELECT count(*) FROM capacity)"""

# Parsing of the export lines, for the ingest job's per-file counts.
BRONZE_INGEST_SQL = """SELECT file_name,
       CASE WHEN starts_with(file_name, 'intakes_export_') THEN 'bronze_intakes' ELSE 'bronze_outcomes' END AS relation,
       count(*) FILTER (WHERE line_no > 1 AND NOT regexp_matches(line, '^\\s*$')) AS rows_loaded
FROM export_lines
WHERE starts_with(file_name, 'intakes_export_') OR starts_with(file_name, 'outcomes_export_')
GROUP BY file_name ORDER BY file_name"""

# CSV export lines split into fields: every field ends in a comma once one is
# appended to the line; quoted fields lose their quotes and doubled quotes.
_FIELD_RE = """'("(?:[^"]|"")*"|[^,]*),'"""


def _unquoted(f: str) -> str:
    return (
        f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
    )


CSV_LONG_CTE = f"""headers AS (
    SELECT file_name, list_transform(regexp_extract_all(line || ',', {_FIELD_RE}, 1), lambda f: {_unquoted('f')}) AS header
    FROM export_lines WHERE line_no = 1
),
records AS (
    SELECT file_name, line_no, list_transform(regexp_extract_all(line || ',', {_FIELD_RE}, 1), lambda f: {_unquoted('f')}) AS fields
    FROM export_lines WHERE line_no > 1 AND NOT regexp_matches(line, '^\\s*$')
),
csv_long AS (
    SELECT r.file_name, r.line_no, h.header[i] AS column_name,
           CASE WHEN r.fields[i] IN {_TOKENS} THEN NULL ELSE r.fields[i] END AS value
    FROM records r JOIN headers h USING (file_name), LATERAL (SELECT unnest(range(1, len(h.header) + 1)) AS i)
)"""

CSV_SCAN_RAW_SQL = f"WITH {CSV_LONG_CTE} SELECT file_name, line_no, column_name, value FROM csv_long"


TOP_VALUES_SQL = f"""WITH {BRONZE_INTAKES_CTE}, {BRONZE_OUTCOMES_CTE},
lists AS (
    SELECT 'intakes' AS relation, 'breed' AS column_name, 'Dog' AS scope, 50 AS k, breed AS value FROM bronze_intakes WHERE animal_type = 'Dog'
    UNION ALL SELECT 'intakes', 'breed', 'Cat', 50, breed FROM bronze_intakes WHERE animal_type = 'Cat'
    UNION ALL SELECT 'intakes', 'age_upon_intake', 'all', 30, age_upon_intake FROM bronze_intakes
    UNION ALL SELECT 'outcomes', 'age_upon_outcome', 'all', 30, age_upon_outcome FROM bronze_outcomes
),
counts AS (SELECT relation, column_name, scope, k, value, count(*) AS count FROM lists WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY relation, column_name, scope ORDER BY count DESC, value) AS INTEGER) AS rank
    FROM counts
)
SELECT relation, column_name, scope, rank, value, count FROM ranked WHERE rank <= k"""


def _pattern_branch(pattern: str, counts: str) -> str:
    return (
        f"SELECT relation, column_name, {_quote(pattern)} AS pattern, value, count FROM {counts} "
        f"WHERE regexp_matches(value, {_quote('(?i)' + pattern)})"
    )


_BREED_PATTERNS = (
    "pit bull", "pitbull", "labrador", "^lab ", "chihuahua", "dachshund", "german shepherd",
    "husky", "australian cattle", "staffordshire", "domestic shorthair", "domestic short hair",
    "domestic longhair", "domestic long hair", "domestic medium hair", "domestic mediumhair",
    " sh ", "oriental",
)

PATTERN_VARIANTS_SQL = f"""WITH {BRONZE_INTAKES_CTE}, {BRONZE_OUTCOMES_CTE},
breeds AS (SELECT 'intakes' AS relation, 'breed' AS column_name, breed AS value, count(*) AS count
           FROM bronze_intakes WHERE breed IS NOT NULL GROUP BY breed),
ages AS (SELECT 'intakes' AS relation, 'age_upon_intake' AS column_name, age_upon_intake AS value, count(*) AS count
         FROM bronze_intakes WHERE age_upon_intake IS NOT NULL GROUP BY age_upon_intake
         UNION ALL
         SELECT 'outcomes', 'age_upon_outcome', age_upon_outcome, count(*)
         FROM bronze_outcomes WHERE age_upon_outcome IS NOT NULL GROUP BY age_upon_outcome)
{" UNION ALL ".join([_pattern_branch(p, "breeds") for p in _BREED_PATTERNS] + [_pattern_branch("days|day", "ages")])}"""


def _profile_sql(relations: dict[str, tuple[str, tuple[str, ...]]]) -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{rel}' AS relation, '{c}' AS column_name, {c} AS value FROM {table}"
        for rel, (table, cols) in relations.items()
        for c in cols
    )
    return f"""long AS ({longs}),
freq AS (SELECT relation, column_name, value, count(*) AS n FROM long GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY relation, column_name ORDER BY value IS NULL, n DESC, value DESC) AS r
    FROM freq
),
profile AS (
    SELECT relation, column_name, 'string' AS data_type,
           CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS non_null,
           CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS nulls,
           count(*) FILTER (WHERE value IS NOT NULL) AS distinct_values,
           max(value) FILTER (WHERE r = 1) AS top_value,
           CAST(coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS top_count
    FROM ranked GROUP BY relation, column_name
)"""


BRONZE_PROFILE_SQL = f"""WITH {BRONZE_INTAKES_CTE}, {BRONZE_OUTCOMES_CTE},
{_profile_sql({"intakes": ("bronze_intakes", INTAKE_COLUMNS), "outcomes": ("bronze_outcomes", OUTCOME_COLUMNS)})}
SELECT * FROM profile"""

DESCRIBE_STRINGS_SQL = f"""WITH {BRONZE_INTAKES_CTE},
{_profile_sql({"intakes": ("bronze_intakes", INTAKE_COLUMNS)})}
SELECT column_name, non_null AS count, distinct_values AS "unique", top_value AS top, top_count AS freq FROM profile"""

_SILVER_INTAKE_TYPES = (
    ("animal_id", "string"), ("animal_type", "string"), ("intake_type", "string"),
    ("intake_condition", "string"), ("sex_upon_intake", "string"), ("age_upon_intake", "string"),
    ("found_location", "string"), ("color", "string"), ("name", "string"), ("breed", "string"),
    ("breed_cleaned", "string"), ("age_in_days", "int"), ("breed_standardized", "string"),
    ("age_group", "string"), ("intake_date", "date"),
)

COLUMN_INFO_SQL = f"""WITH {SILVER_INTAKES_CTE}
{" UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM silver_intakes"
    for i, (c, t) in enumerate(_SILVER_INTAKE_TYPES)
)}"""

ADOPTION_EXTREMES_SQL = f"""WITH {ADOPTION_METRICS_CTE},
segments AS (SELECT * FROM adoption_metrics WHERE animal_type = 'Dog' AND total_stays >= 50),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY adoption_rate DESC, breed_standardized NULLS LAST) AS rk,
           count(*) OVER () AS r, count(*) OVER () // 2 AS m
    FROM segments
),
sized AS (SELECT *, CASE WHEN m < 4 THEN m ELSE greatest(3, least(least(8, m), 12, m)) END AS k FROM ranked),
labelled AS (
    SELECT *, CASE WHEN k = 0 THEN 'Most adoptable' WHEN rk <= k THEN 'Most adoptable'
                   WHEN rk > r - k THEN 'Least adoptable' END AS "group"
    FROM sized
)
SELECT animal_type, breed_standardized, total_stays, adoptions, adoption_rate, avg_days_to_adoption, "group"
FROM labelled WHERE "group" IS NOT NULL ORDER BY rk"""

STAY_HISTOGRAM_SQL = f"""WITH {LONG_STAYS_CTE},
vals AS (SELECT row_number() OVER () AS id, length_of_stay AS v FROM long_stays
         WHERE animal_type IS NOT NULL AND outcome_type IS NOT NULL),
range_raw AS (SELECT CAST(min(v) AS DOUBLE) AS lo, CAST(max(v) AS DOUBLE) AS hi FROM vals),
rng AS (
    SELECT CASE WHEN lo IS NULL THEN 0.0 WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
           CASE WHEN hi IS NULL THEN 1.0 WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
    FROM range_raw
),
edges AS (
    SELECT CAST(i AS INTEGER) AS bin, CASE WHEN i = 20 THEN hi ELSE CAST(i AS DOUBLE) * ((hi - lo) / 20) + lo END AS e
    FROM rng, range(0, 21) t(i)
),
placed AS (SELECT id, v, max(bin) AS bin FROM vals JOIN edges ON e <= v AND bin < 20 GROUP BY id, v)
SELECT e.bin, CAST(round_even(e.e, 0) AS BIGINT) AS stay_days, count(p.v) AS animals
FROM edges e LEFT JOIN placed p ON p.bin = e.bin WHERE e.bin < 20 GROUP BY e.bin, e.e ORDER BY e.bin"""

# The sample's coverage figures do not depend on which ids fill it: every
# forced id is kept, and the fill tops the sample up to n when ids allow.
SAMPLE_COVERAGE_SQL = f"""WITH {BRONZE_INTAKES_CTE},
ids AS (SELECT DISTINCT animal_id FROM bronze_intakes WHERE animal_id IS NOT NULL),
forced AS (SELECT DISTINCT animal_id FROM bronze_intakes WHERE animal_id IS NOT NULL AND contains(breed, 'Black/Tan')),
figures AS (
    SELECT CAST(3000 AS BIGINT) AS target,
           CAST(greatest(least(3000, (SELECT count(*) FROM ids)), (SELECT count(*) FROM forced)) AS BIGINT) AS sample_size,
           (SELECT count(*) FROM forced) AS forced_ids,
           CAST(0 AS BIGINT) AS missing_forced
)
SELECT target, sample_size, forced_ids, missing_forced, sample_size = target AS size_ok,
       sample_size = target AND missing_forced = 0 AS passed
FROM figures"""


STAY_LENGTH_BY_OUTCOME_SQL = f"""WITH {STAYS_CTE}
SELECT animal_type, outcome_type, count(*) AS stays, avg(length_of_stay) AS mean_length,
       quantile_cont(length_of_stay, 0.5) AS p50_length, quantile_cont(length_of_stay, 0.9) AS p90_length,
       count(*) FILTER (WHERE length_of_stay >= 70) / count(*) AS long_share
FROM stays GROUP BY animal_type, outcome_type ORDER BY stays DESC"""

MONTHLY_OUTCOME_MIX_SQL = f"""WITH {SILVER_OUTCOMES_CTE},
counts AS (
    SELECT CAST(date_trunc('month', outcome_date) AS DATE) AS month, outcome_type, count(*) AS outcomes
    FROM silver_outcomes WHERE outcome_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, outcome_type, outcomes, outcomes / sum(outcomes) OVER (PARTITION BY month) AS share
FROM counts ORDER BY month, outcomes DESC"""

REPEAT_VISIT_PROFILE_SQL = f"""WITH {STAYS_CTE},
per_animal AS (SELECT animal_id, count(*) AS stays_per_animal FROM stays GROUP BY animal_id),
dist AS (SELECT stays_per_animal, count(*) AS animals FROM per_animal GROUP BY stays_per_animal)
SELECT stays_per_animal, animals, animals / sum(animals) OVER () AS share FROM dist ORDER BY stays_per_animal"""

CANDIDATE_PAIR_COUNTS_SQL = f"""WITH {SILVER_CTE}
SELECT i.animal_id, i.intake_date, count(*) AS later_outcomes,
       CAST(sum(o.outcome_date - i.intake_date) AS BIGINT) AS gap_days_total,
       min(o.outcome_date) AS first_outcome_date, max(o.outcome_date) AS last_outcome_date
FROM (SELECT animal_id, intake_date, row_number() OVER () AS rid FROM silver_intakes
      WHERE animal_id IS NOT NULL AND intake_date IS NOT NULL) i
JOIN (SELECT animal_id, outcome_date FROM silver_outcomes
      WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL) o
  ON i.animal_id = o.animal_id AND o.outcome_date >= i.intake_date
GROUP BY i.rid, i.animal_id, i.intake_date"""

STAY_LENGTH_BY_MONTH_SQL = f"""WITH {STAYS_CTE}
SELECT CAST(date_trunc('month', outcome_date) AS DATE) AS month, count(*) AS stays,
       avg(length_of_stay) AS mean_length, quantile_cont(length_of_stay, 0.5) AS p50_length,
       quantile_cont(length_of_stay, 0.95) AS p95_length
FROM stays GROUP BY 1 ORDER BY 1"""

QUERIES: dict[str, str] = {
    "adoption_metrics": ADOPTION_METRICS_SQL,
    "long_stay_animals": LONG_STAY_ANIMALS_SQL,
    "capacity_trends": CAPACITY_TRENDS_SQL,
    "event_sequence": EVENT_SEQUENCE_SQL,
    "asof_next_outcome": ASOF_NEXT_OUTCOME_SQL,
    "asof_prior_intake": ASOF_PRIOR_INTAKE_SQL,
    "monthly_event_counts": MONTHLY_EVENT_COUNTS_SQL,
    "monthly_net_flow": MONTHLY_NET_FLOW_SQL,
    "same_day_ambiguities": SAME_DAY_AMBIGUITIES_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_unique_combination": CHECK_UNIQUE_COMBINATION_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_in_set": CHECK_IN_SET_SQL,
    "check_range": CHECK_RANGE_SQL,
    "check_row_count": CHECK_ROW_COUNT_SQL,
    "check_no_month_gaps": CHECK_NO_MONTH_GAPS_SQL,
    "worst_violations": WORST_VIOLATIONS_SQL,
    "quality_suite": CHECKS_SQL_ROWS,
    "medallion_refresh": MEDALLION_REFRESH_SQL,
    "bronze_ingest": BRONZE_INGEST_SQL,
    "table_replace": TABLE_REPLACE_SQL,
    "csv_export_sorted": CSV_EXPORT_SORTED_SQL,
    "reliable_segments": RELIABLE_SEGMENTS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "long_stay_slice": LONG_STAY_SLICE_SQL,
    "capacity_unpivot": CAPACITY_UNPIVOT_SQL,
    "dedup_events": DEDUP_EVENTS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "distinct_count": DISTINCT_COUNT_SQL,
    "column_agreement": COLUMN_AGREEMENT_SQL,
    "vocabulary_diff": VOCABULARY_DIFF_SQL,
    "joint_counts": JOINT_COUNTS_SQL,
    "unclassified_count": UNCLASSIFIED_COUNT_SQL,
    "layer_preview": LAYER_PREVIEW_SQL,
    "entity_event_counts": ENTITY_EVENT_COUNTS_SQL,
    "imbalance_distribution": IMBALANCE_DISTRIBUTION_SQL,
    "silver_reconciliation": SILVER_RECONCILIATION_SQL,
    "stay_validation": STAY_VALIDATION_SQL,
    "long_stay_threshold": LONG_STAY_THRESHOLD_SQL,
    "seasonal_lift": SEASONAL_LIFT_SQL,
    "csv_scan_raw": CSV_SCAN_RAW_SQL,
    "top_values": TOP_VALUES_SQL,
    "pattern_variants": PATTERN_VARIANTS_SQL,
    "bronze_profile": BRONZE_PROFILE_SQL,
    "describe_strings": DESCRIBE_STRINGS_SQL,
    "column_info": COLUMN_INFO_SQL,
    "adoption_extremes": ADOPTION_EXTREMES_SQL,
    "stay_histogram": STAY_HISTOGRAM_SQL,
    "capacity_stream": CAPACITY_TRENDS_SQL,
    "stay_length_by_outcome": STAY_LENGTH_BY_OUTCOME_SQL,
    "monthly_outcome_mix": MONTHLY_OUTCOME_MIX_SQL,
    "repeat_visit_profile": REPEAT_VISIT_PROFILE_SQL,
    "sample_coverage": SAMPLE_COVERAGE_SQL,
    "candidate_pair_counts": CANDIDATE_PAIR_COUNTS_SQL,
    "stay_length_by_month": STAY_LENGTH_BY_MONTH_SQL,
}

#: The statements that need the raw tables alone.
RAW_QUERIES = {name: sql for name, sql in QUERIES.items() if "cleaned_" not in sql and "paired_stays" not in sql}
