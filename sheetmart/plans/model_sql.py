"""Reference SQL (DuckDB dialect) for the model tables, used to test the Spark builds.

Each constant states what one build returns, over the sheet tables registered as
views under their own names.  Ids follow the same fixed order as the Spark
builds: lookups by label, plans by code, benefits by their stored columns.
"""

from __future__ import annotations

from sheetmart.functions.text import FALSE_WORDS, TRUE_WORDS, WHITESPACE

# Load time used by the reference statements; the Spark jobs under test are run
# with the same instant.
REFERENCE_LOAD_TIME = "2026-01-01 00:00:00"


def strip_sql(expr: str) -> str:
    """DuckDB expression stripping the 29 white-space code points from both ends."""
    return f"trim({expr}, '{WHITESPACE}')"


def money_sql(expr: str) -> str:
    """Round a double's shortest text half away from zero to decimal(10,2); NaN and infinity give null."""
    return (
        f"CASE WHEN {expr} IS NULL OR isnan({expr}) OR isinf({expr}) THEN NULL "
        f"ELSE CAST(CAST({expr} AS VARCHAR) AS DECIMAL(10,2)) END"
    )


def flag_sql(expr: str) -> str:
    """Flag text to boolean; other text gives an error, as the Spark cast does."""
    t = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    f = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    word = f"lower({strip_sql(expr)})"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN {word} IN ({t}) THEN TRUE "
        f"WHEN {word} IN ({f}) THEN FALSE ELSE error('invalid flag text: ' || {expr}) END"
    )


def lookup_sql(sheet: str, column: str, id_col: str, label: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {label}) AS BIGINT) AS {id_col}, {label}
FROM (SELECT DISTINCT {strip_sql(column)} AS {label} FROM {sheet}
      WHERE {column} IS NOT NULL AND {strip_sql(column)} <> '')
"""


CARRIER_SQL = lookup_sql("carrier_sheet", "carrier_name", "carrier_id", "name")
NETWORK_TYPE_SQL = lookup_sql("network_type_sheet", "network_type", "network_type_id", "name")
PLAN_CATEGORY_SQL = lookup_sql("plan_category_sheet", "plan_category", "plan_category_id", "category")
PLAN_TYPE_SQL = lookup_sql("plan_type_sheet", "plan_type", "plan_type_id", "name")
SERVICE_TYPE_SQL = lookup_sql("service_type_sheet", "service_type", "service_type_id", "type")

PROCEDURE_CANDIDATES_SQL = f"""
SELECT p.cdt_code, p.name, p.service_type, s.service_type_id
FROM (SELECT DISTINCT {strip_sql('cdt_code')} AS cdt_code, {strip_sql('procedure_name')} AS name,
             {strip_sql('service_type')} AS service_type
      FROM procedure_sheet WHERE cdt_code IS NOT NULL) p
JOIN ({SERVICE_TYPE_SQL}) s ON p.service_type = s.type
"""

PROCEDURE_SQL = f"""
SELECT cdt_code, name, service_type_id FROM (
  SELECT *, row_number() OVER (PARTITION BY cdt_code ORDER BY name NULLS LAST, service_type NULLS LAST) AS rn
  FROM ({PROCEDURE_CANDIDATES_SQL})
) WHERE rn = 1
"""

PLAN_RESOLVED_SQL = f"""
SELECT c.carrier_id, t.plan_type_id, g.plan_category_id, p.plan_code AS code, p.plan_name AS name, p.plan_cost
FROM (SELECT DISTINCT {strip_sql('carrier_name')} AS carrier_name, {strip_sql('plan_name')} AS plan_name,
             {strip_sql('plan_code')} AS plan_code, {strip_sql('plan_type')} AS plan_type,
             {strip_sql('plan_category')} AS plan_category, plan_cost
      FROM plan_sheet WHERE plan_code IS NOT NULL) p
JOIN ({CARRIER_SQL}) c ON p.carrier_name = c.name
JOIN ({PLAN_TYPE_SQL}) t ON p.plan_type = t.name
JOIN ({PLAN_CATEGORY_SQL}) g ON p.plan_category = g.category
"""

PLAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS plan_id, carrier_id, plan_type_id, plan_category_id,
       code, name, {money_sql('plan_cost')} AS cost, TIMESTAMP '{REFERENCE_LOAD_TIME}' AS load_timestamp
FROM ({PLAN_RESOLVED_SQL})
"""

BENEFIT_ROWS_SQL = f"""
SELECT DISTINCT {strip_sql('plan_name')} AS plan_name, {strip_sql('cdt_code')} AS cdt_code,
       {strip_sql('service_type')} AS service_type, {strip_sql('network_type')} AS network_type,
       copay, coinsurance, {strip_sql('annual_max_applies')} AS annual_max_applies,
       {strip_sql('subject_to_deductible')} AS subject_to_deductible, discount_percent, {strip_sql('notes')} AS notes
FROM plan_benefit_sheet
WHERE carrier_name IS NOT NULL AND plan_code IS NOT NULL AND plan_name IS NOT NULL AND cdt_code IS NOT NULL
"""

BENEFIT_TYPED_SQL = f"""
SELECT p.plan_id, b.cdt_code, n.network_type_id, s.service_type_id,
       {money_sql('b.copay')} AS copay, {money_sql('b.coinsurance')} AS coinsurance,
       {flag_sql('b.annual_max_applies')} AS annual_max_applies,
       {flag_sql('b.subject_to_deductible')} AS subject_to_deductible,
       {money_sql('b.discount_percent')} AS discount_percent
FROM ({BENEFIT_ROWS_SQL}) b
JOIN ({PLAN_SQL}) p ON b.plan_name = p.name
JOIN ({NETWORK_TYPE_SQL}) n ON b.network_type = n.name
JOIN ({SERVICE_TYPE_SQL}) s ON b.service_type = s.type
WHERE b.cdt_code IN (SELECT cdt_code FROM ({PROCEDURE_SQL}))
"""

PLAN_BENEFIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plan_id, cdt_code, network_type_id, service_type_id, copay NULLS LAST,
           coinsurance NULLS LAST, annual_max_applies NULLS LAST, subject_to_deductible NULLS LAST,
           discount_percent NULLS LAST) AS BIGINT) AS plan_benefit_id,
       *, TIMESTAMP '{REFERENCE_LOAD_TIME}' AS load_timestamp
FROM ({BENEFIT_TYPED_SQL})
"""

def _cell_value_sql() -> str:
    from sheetmart.sources.workbook import NULL_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN cell_kind = 'e' OR cell_text IS NULL OR cell_text IN ({tokens}) THEN NULL ELSE cell_text END"


UPLOADED_PROCEDURE_ROWS_SQL = f"""
SELECT max(CASE WHEN column_index = 1 THEN {_cell_value_sql()} END) AS cdt_code,
       max(CASE WHEN column_index = 2 THEN {_cell_value_sql()} END) AS procedure_name,
       max(CASE WHEN column_index = 3 THEN {_cell_value_sql()} END) AS service_type
FROM workbook_cell
WHERE sheet_name = 'Procedure' AND row_index >= 2 AND column_index IN (1, 2, 3)
GROUP BY workbook_id, sheet_index, row_index
"""

# Existing procedures keep their rows; uploaded rows are built like the sheet's and
# added only for codes the table lacks.
MERGE_NEW_PROCEDURES_SQL = f"""
WITH existing AS ({PROCEDURE_SQL}),
uploaded AS ({PROCEDURE_SQL.replace("FROM procedure_sheet", "FROM (" + UPLOADED_PROCEDURE_ROWS_SQL + ")")})
SELECT cdt_code, name, service_type_id, 'existing' AS source FROM existing
UNION ALL
SELECT cdt_code, name, service_type_id, 'new' AS source FROM uploaded
WHERE cdt_code NOT IN (SELECT cdt_code FROM existing)
"""

# Per carrier: benefit rows and how their coinsurance is stated (a value above 1
# reads as a percent, one in (0, 1] as a fraction).
COINSURANCE_SCALE_SQL = f"""
WITH rows AS (
  SELECT nullif({strip_sql('carrier_name')}, '') AS carrier_name,
         CASE WHEN NOT isnan(coinsurance) THEN coinsurance END AS stated
  FROM plan_benefit_sheet
)
SELECT carrier_name, count(*) AS benefit_rows, count(stated) AS stated_rows,
       count(*) FILTER (WHERE stated > 0 AND stated <= 1) AS fraction_rows,
       count(*) FILTER (WHERE stated > 1) AS percent_rows,
       count(*) FILTER (WHERE stated = 0) AS zero_rows,
       count(*) FILTER (WHERE stated < 0) AS negative_rows,
       max(stated) AS max_coinsurance,
       CASE WHEN fraction_rows > 0 AND percent_rows > 0 THEN 'mixed'
            WHEN percent_rows > 0 THEN 'percent'
            WHEN fraction_rows > 0 THEN 'fraction'
            ELSE 'unknown' END AS scale
FROM rows GROUP BY carrier_name
"""

MODEL_SQL = {
    "carrier": CARRIER_SQL,
    "network_type": NETWORK_TYPE_SQL,
    "plan_category": PLAN_CATEGORY_SQL,
    "plan_type": PLAN_TYPE_SQL,
    "service_type": SERVICE_TYPE_SQL,
    "procedure": PROCEDURE_SQL,
    "plan": PLAN_SQL,
    "plan_benefit": PLAN_BENEFIT_SQL,
}
