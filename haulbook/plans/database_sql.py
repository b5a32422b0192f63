"""DuckDB reference queries for `haulbook.plans.database`."""

from haulbook.plans.defaults import MONTH_END
from haulbook.plans.fleet_sql import vehicles_as_of_sql
from haulbook.plans.history_sql import SAVE_HISTORY
from haulbook.plans.sync_sql import SYNC_MONTH_TO_DATE
from haulbook.schemas import METRIC_COLUMNS

_CUTOFF_DAY = f"SELECT DATE '{MONTH_END}' AS as_of"

REGISTRY_DATABASE_EXTRACT = (
    f"SELECT * EXCLUDE (as_of) FROM ({vehicles_as_of_sql(_CUTOFF_DAY)})"
)

_FINITE_METRICS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in METRIC_COLUMNS
)

HISTORY_DATABASE_UPSERT = f"SELECT * REPLACE ({_FINITE_METRICS}) FROM ({SAVE_HISTORY})"

SYNC_BETWEEN_DATABASES = (
    f"SELECT * REPLACE ({_FINITE_METRICS}) FROM ({SYNC_MONTH_TO_DATE})"
)
