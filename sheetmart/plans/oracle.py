"""Reference SQL (DuckDB dialect) for the model jobs, keyed by job name."""

from __future__ import annotations

from sheetmart.plans.comparison_sql import BENEFIT_CONFLICTS_SQL, BENEFIT_TERMS_HISTORY_SQL, COMPARE_PLANS_SQL, REFRESH_BLOCKERS_SQL
from sheetmart.plans.model_sql import COINSURANCE_SCALE_SQL, MERGE_NEW_PROCEDURES_SQL, MODEL_SQL


def reference_sql() -> dict[str, str]:
    """Job name -> SQL stating its result over the sheet tables."""
    out = {f"build_{t}": sql for t, sql in MODEL_SQL.items()}
    out["merge_new_procedures"] = MERGE_NEW_PROCEDURES_SQL
    out["benefit_coinsurance_scale"] = COINSURANCE_SCALE_SQL
    out["benefit_conflicts"] = BENEFIT_CONFLICTS_SQL
    out["benefit_terms_history"] = BENEFIT_TERMS_HISTORY_SQL
    out["compare_plans"] = COMPARE_PLANS_SQL
    out["refresh_blockers"] = REFRESH_BLOCKERS_SQL
    return out
