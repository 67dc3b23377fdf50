"""DuckDB query for the effective licence of each law."""

from clearshelf.plans.shared_sql import LICENSED_LAWS_CTE

LAW_EFFECTIVE_LICENSE_SQL = f"WITH {LICENSED_LAWS_CTE} SELECT * FROM licensed_laws"
