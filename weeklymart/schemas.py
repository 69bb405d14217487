"""Names and explicit schemas of the tables shared across jobs. The library never uses schema inference."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table name and an ordered mapping of column names to SQL types."""

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def extended(self, **types: str) -> Table:
        """Return a copy with additional columns, which are read as null from files that lack them."""
        return Table(self.name, self.types | types)

    def named(self, name: str) -> Table:
        """Return a table with the same schema and the given name."""
        return Table(name, self.types)


MEASURE_TYPES = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "stock_volume": "bigint",
}
BAR_TYPES = {"symbol": "string", "week_date": "timestamp_ntz", **MEASURE_TYPES}
PROFILE_TYPES = {
    "symbol": "string",
    "asset_type": "string",
    "company_name": "string",
    "description": "string",
    "exchange_code": "string",
    "currency": "string",
    "country": "string",
    "sector": "string",
    "industry": "string",
    "market_cap": "bigint",
}

MEASURES = list(MEASURE_TYPES)
PRICE_MEASURES = MEASURES[:4]
BAR_KEY = ["symbol", "week_date"]
BAR_COLUMNS = list(BAR_TYPES)
PROFILE_COLUMNS = list(PROFILE_TYPES)
PROFILE_ATTRIBUTES = PROFILE_COLUMNS[1:]
FACT_KEY = ["company_id", "date_id"]

# Control and source tables for the extract.
SYMBOL_UNIVERSE = Table("symbol_universe", {"list_id": "bigint", "symbol": "string"})
DAILY_QUOTES = Table(
    "daily_quotes",
    {
        "quote_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        **MEASURE_TYPES,
        "received_at": "timestamp_ntz",
    },
)

# Archives of landed files, one whole file per row.
_ARCHIVED_FILE_TYPES = {"run_no": "int", "landed_at": "timestamp_ntz", "body": "string"}
PRICE_DOCUMENTS = Table(
    "price_documents", {"object_key": "string", **_ARCHIVED_FILE_TYPES}
)
COMPANY_DOCUMENTS = PRICE_DOCUMENTS.named("company_documents")
PRICE_STAGE_FILES = Table(
    "price_stage_files", {"file_path": "string", **_ARCHIVED_FILE_TYPES}
)
COMPANY_STAGE_FILES = PRICE_STAGE_FILES.named("company_stage_files")
ARCHIVES = (PRICE_DOCUMENTS, COMPANY_DOCUMENTS, PRICE_STAGE_FILES, COMPANY_STAGE_FILES)

# Read-only inputs supplied by upstream systems.
INPUT_TABLES = (SYMBOL_UNIVERSE, DAILY_QUOTES, *ARCHIVES)

# Staging tables: rows that have been loaded but not yet merged.
STOCK_INFO = Table(
    "stock_info", {**BAR_TYPES, "run_no": "int", "loaded_at": "timestamp_ntz"}
)
COMPANY_INFO = Table(
    "company_info", {**PROFILE_TYPES, "run_no": "int", "loaded_at": "timestamp_ntz"}
)
STAGING_TABLES = (STOCK_INFO, COMPANY_INFO)

# Staged rows that are temporarily or permanently excluded from the mart.
WAITING_PRICES = STOCK_INFO.named("waiting_prices")
QUARANTINED_PRICES = STOCK_INFO.named("quarantined_prices").extended(reason="string")
QUARANTINED_PROFILES = COMPANY_INFO.named("quarantined_profiles").extended(
    reason="string"
)

# The star schema.
DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "week_date": "timestamp_ntz",
        "cal_year": "bigint",
        "cal_month": "bigint",
        "cal_day": "bigint",
        "day_of_week": "bigint",
    },
)
DIM_COMPANY = Table("dim_company", {"company_id": "bigint", **PROFILE_TYPES})
FACT = Table(
    "fact_weekly_price", {"company_id": "bigint", "date_id": "bigint", **MEASURE_TYPES}
)
MART_TABLES = (FACT, DIM_COMPANY, DIM_DATE)

# Load jobs record each row's source run in an audit column, which is null for rows written by other means.
AUDITED_DIM_COMPANY = DIM_COMPANY.extended(run_no="int")
AUDITED_FACT = FACT.extended(run_no="int")
