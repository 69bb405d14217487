"""File locations and record layouts of the two feeds: prices and company profiles."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from weeklymart import schemas
from weeklymart.schemas import Table

DOCUMENT_SUFFIX = ".json"
# How long a run waits for documents from both feeds.
ARRIVAL_TIMEOUT = timedelta(seconds=360)

# Keys of the provider's weekly-series document.
META_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"
SERIES_KEY = "Weekly Time Series"
METRIC_KEYS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "stock_volume": "5. volume",
}

# Keys of the provider's company overview, also used as the company CSV header.
PROFILE_KEYS = {
    "symbol": "Symbol",
    "asset_type": "AssetType",
    "company_name": "Name",
    "description": "Description",
    "exchange_code": "Exchange",
    "currency": "Currency",
    "country": "Country",
    "sector": "Sector",
    "industry": "Industry",
    "market_cap": "MarketCapitalization",
}

# Maximum length, in characters, of the length-limited profile columns.
PROFILE_MAX_LENGTHS = {
    "symbol": 50,
    "asset_type": 50,
    "company_name": 100,
    "exchange_code": 50,
    "currency": 50,
    "country": 70,
}


@dataclass(frozen=True, eq=False)
class Feed:
    """Per-feed configuration for ingesting prices or profiles from the raw directory into staging."""

    kind: str
    raw_prefix: str
    stage_prefix: str
    header: tuple[str, ...]
    record_types: dict[str, str]
    natural_key: tuple[str, ...]
    max_lengths: dict[str, int]
    multi_line_records: bool
    records_per_file: int
    document_archive: Table
    stage_archive: Table
    staging: Table

    def stage_folder(self, stage_dir: str) -> str:
        return f"{stage_dir}/{self.stage_prefix}".rstrip("/")


PRICES = Feed(
    kind="price",
    raw_prefix="raw_data/stock_info/",
    stage_prefix="transformed_data/stock_info/",
    header=("Symbol", "Date", "Open", "High", "Low", "Close", "Volume"),
    record_types=schemas.BAR_TYPES,
    natural_key=("symbol", "week_date"),
    max_lengths={},
    multi_line_records=False,
    records_per_file=250_000,
    document_archive=schemas.PRICE_DOCUMENTS,
    stage_archive=schemas.PRICE_STAGE_FILES,
    staging=schemas.STOCK_INFO,
)
COMPANIES = Feed(
    kind="company",
    raw_prefix="raw_data/company_info/",
    stage_prefix="transformed_data/company_info/",
    header=tuple(PROFILE_KEYS.values()),
    record_types=schemas.PROFILE_TYPES,
    natural_key=("symbol",),
    max_lengths=PROFILE_MAX_LENGTHS,
    multi_line_records=True,
    records_per_file=10_000,
    document_archive=schemas.COMPANY_DOCUMENTS,
    stage_archive=schemas.COMPANY_STAGE_FILES,
    staging=schemas.COMPANY_INFO,
)
FEEDS = (PRICES, COMPANIES)
