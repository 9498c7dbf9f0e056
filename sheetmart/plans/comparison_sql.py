"""Reference SQL (DuckDB dialect) for the reports that compare plans or list what blocks a refresh."""

from __future__ import annotations

from sheetmart.functions.text import FALSE_WORDS, TRUE_WORDS
from sheetmart.plans.model_sql import (
    BENEFIT_ROWS_SQL,
    CARRIER_SQL,
    NETWORK_TYPE_SQL,
    PLAN_BENEFIT_SQL,
    PLAN_RESOLVED_SQL,
    PLAN_SQL,
    PROCEDURE_CANDIDATES_SQL,
    SERVICE_TYPE_SQL,
    flag_sql,
    money_sql,
    strip_sql,
)

BENEFIT_CONFLICTS_SQL = f"""
WITH b AS ({PLAN_BENEFIT_SQL})
SELECT p.code AS plan_code, b.cdt_code, n.name AS network_type, count(*) AS benefit_rows,
       count(DISTINCT (b.copay, b.coinsurance, b.annual_max_applies, b.subject_to_deductible, b.discount_percent)) AS variants
FROM b JOIN ({PLAN_SQL}) p USING (plan_id) JOIN ({NETWORK_TYPE_SQL}) n USING (network_type_id)
GROUP BY ALL HAVING variants > 1
"""

COMPARE_PLANS_SQL = f"""
WITH b AS ({PLAN_BENEFIT_SQL})
SELECT p.code AS plan_code, p.name AS plan_name, c.name AS carrier_name, p.cost, n.name AS network_type, s.type AS service_type,
       count(DISTINCT b.cdt_code) AS procedures, min(b.copay) AS min_copay, max(b.copay) AS max_copay,
       min(b.coinsurance) AS min_coinsurance, max(b.coinsurance) AS max_coinsurance
FROM b JOIN ({PLAN_SQL}) p USING (plan_id) JOIN ({CARRIER_SQL}) c USING (carrier_id)
JOIN ({NETWORK_TYPE_SQL}) n USING (network_type_id) JOIN ({SERVICE_TYPE_SQL}) s ON b.service_type_id = s.service_type_id
GROUP BY ALL
"""

# Terms that were not stated at the instant before start a period; the first later
# instant that does not state them ends it.
BENEFIT_TERMS_HISTORY_SQL = f"""
WITH stated AS (
  SELECT DISTINCT p.code AS plan_code, {strip_sql('b.cdt_code')} AS cdt_code, n.name AS network_type,
         {{'copay': {money_sql('b.copay')}, 'coinsurance': {money_sql('b.coinsurance')},
           'annual_max_applies': {flag_sql('b.annual_max_applies')}, 'subject_to_deductible': {flag_sql('b.subject_to_deductible')},
           'discount_percent': {money_sql('b.discount_percent')}}} AS terms, b.updated_at AS instant
  FROM plan_benefit_sheet b JOIN ({PLAN_SQL}) p ON {strip_sql('b.plan_name')} = p.name
  JOIN ({NETWORK_TYPE_SQL}) n ON {strip_sql('b.network_type')} = n.name JOIN ({SERVICE_TYPE_SQL}) s ON {strip_sql('b.service_type')} = s.type
  WHERE b.carrier_name IS NOT NULL AND b.plan_code IS NOT NULL AND b.updated_at IS NOT NULL
  AND {strip_sql('b.cdt_code')} IN (SELECT cdt_code FROM ({PROCEDURE_CANDIDATES_SQL}))
), instants AS (
  SELECT *, lag(instant) OVER (PARTITION BY plan_code, cdt_code, network_type ORDER BY instant) AS before
  FROM (SELECT DISTINCT plan_code, cdt_code, network_type, instant FROM stated)
), starts AS (
  SELECT s.* FROM stated s JOIN instants i USING (plan_code, cdt_code, network_type, instant)
  WHERE NOT EXISTS (SELECT 1 FROM stated o WHERE o.plan_code = s.plan_code AND o.cdt_code = s.cdt_code
                    AND o.network_type = s.network_type AND o.terms = s.terms AND o.instant = i.before)
)
SELECT s.plan_code, s.cdt_code, s.network_type, unnest(s.terms), s.instant AS valid_from,
       (SELECT min(i.instant) FROM instants i WHERE i.plan_code = s.plan_code AND i.cdt_code = s.cdt_code
        AND i.network_type = s.network_type AND i.instant > s.instant
        AND NOT EXISTS (SELECT 1 FROM stated o WHERE o.plan_code = i.plan_code AND o.cdt_code = i.cdt_code
                        AND o.network_type = i.network_type AND o.terms = s.terms AND o.instant = i.instant)) AS valid_to
FROM starts s
"""


def _overflow(column: str) -> str:
    return f"NOT isnan({column}) AND NOT isinf({column}) AND TRY_CAST(CAST({column} AS VARCHAR) AS DECIMAL(10,2)) IS NULL"


_FLAGS = ", ".join(f"'{word}'" for word in TRUE_WORDS + FALSE_WORDS)
_BENEFIT_FAULTS = [(c, "overflow", _overflow(c)) for c in ("copay", "coinsurance", "discount_percent")] + [
    (c, "invalid_flag", f"lower({strip_sql(c)}) NOT IN ({_FLAGS})") for c in ("annual_max_applies", "subject_to_deductible")
]

REFRESH_BLOCKERS_SQL = f"""
WITH procedures AS ({PROCEDURE_CANDIDATES_SQL}), plans AS ({PLAN_RESOLVED_SQL}),
benefits AS (
  SELECT * FROM ({BENEFIT_ROWS_SQL}) WHERE cdt_code IN (SELECT cdt_code FROM procedures)
  AND plan_name IN (SELECT name FROM plans WHERE name IS NOT NULL)
  AND network_type IN (SELECT name FROM ({NETWORK_TYPE_SQL})) AND service_type IN (SELECT type FROM ({SERVICE_TYPE_SQL}))
)
SELECT 'procedure' AS table_name, cdt_code AS code, 'name' AS column_name, 'null_name' AS reason, count(*) AS row_count
FROM procedures WHERE name IS NULL GROUP BY ALL
UNION ALL SELECT 'plan', code, 'name', 'null_name', count(*) FROM plans WHERE name IS NULL GROUP BY ALL
UNION ALL SELECT 'plan', code, 'code', 'repeated_code', count(*) FROM plans GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'plan', code, 'cost', 'overflow', count(*) FROM plans WHERE {_overflow('plan_cost')} GROUP BY ALL
""" + "".join(
    f"UNION ALL SELECT 'plan_benefit', cdt_code, '{c}', '{reason}', count(*) FROM benefits WHERE {bad} GROUP BY ALL\n"
    for c, reason, bad in _BENEFIT_FAULTS
)
