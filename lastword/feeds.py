"""Retail feed definitions: columns, data types and business keys.

Feeds are append-only, so a business key may be delivered any number of times. `load_date`, the
last column of every feed, records when each row was loaded.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOAD_DATE = "load_date"
TABLE_PREFIX = "input_"
FORMATS = ("parquet", "csv", "csv_crlf", "json")

CODE = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
MONEY = DecimalType(14, 2)
MEASURE = DecimalType(9, 2)

# Maps lowercase source-system column names to canonical column names.
SOURCE_COLUMN_MAPPING = {
    "ayid": "month_id",
    "fiyatlokasyonid": "price_location_id",
    "giriscikis": "direction",
    "magazametrekare": "store_area_m2",
    "piyasatltutar": "market_price_amount",
    "satiskisisayisi": "sales_staff_count",
    "tarihid": "date_id",
    "urunkod": "product_code",
    "year": "product_year",
    "yolcusayisi": "passenger_count",
}


@dataclass(frozen=True)
class Feed:
    """Schema and configuration of a feed.

    `types` lists every column except `load_date`, in table order. The order matters: it breaks ties
    between rows with the same load timestamp. `day_column` is the key column used to partition the
    stored state of a large feed. The remaining fields are set per tenant: the input file `format`,
    and overrides for source and published column names.
    """

    name: str
    key: tuple[str, ...]
    types: Mapping[str, DataType] = field(hash=False)
    day_column: str | None = None
    format: str = "parquet"
    source_names: Mapping[str, str] = field(default_factory=dict, hash=False)
    published_names: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(f"feed {self.name} needs at least one key column")
        if unknown := [column for column in self.key if column not in self.types]:
            raise ValueError(f"feed {self.name} has no columns {unknown} for its key")
        if self.day_column is not None and self.day_column not in self.key:
            raise ValueError(
                f"the day column of feed {self.name} must be part of its key"
            )
        if self.format not in FORMATS:
            raise ValueError(f"the format of feed {self.name} must be one of {FORMATS}")
        if unknown := {*self.source_names, *self.published_names} - {
            *self.types,
            LOAD_DATE,
        }:
            raise ValueError(
                f"feed {self.name} has no columns {sorted(unknown)} to rename"
            )
        source_columns = [self.names_for(column)[0] for column in self.schema.names]
        for names in (self.key, source_columns, self.published_schema.names):
            if len({name.lower() for name in names}) < len(names):
                raise ValueError(f"feed {self.name} has a name twice in {names}")

    def names_for(self, column: str) -> tuple[str, ...]:
        """Return the accepted lowercase source names for a column, in order of preference."""
        if column in self.source_names:
            return (self.source_names[column].lower(),)
        return (
            column,
            *(
                source
                for source, target in SOURCE_COLUMN_MAPPING.items()
                if target == column
            ),
        )

    @property
    def columns(self) -> list[str]:
        """The columns of the snapshot."""
        return list(self.types)

    @property
    def payload(self) -> list[str]:
        """The non-key columns of the snapshot."""
        return [column for column in self.types if column not in self.key]

    @property
    def snapshot_schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    @property
    def published_schema(self) -> StructType:
        names = (self.published_names.get(column, column) for column in self.types)
        return StructType(list(map(StructField, names, self.types.values())))

    @property
    def schema(self) -> StructType:
        """The schema of the raw feed."""
        return self.snapshot_schema.add(LOAD_DATE, TimestampNTZType())

    @property
    def table(self) -> str:
        """The table name of the raw feed in a source directory, catalog or landing zone."""
        return TABLE_PREFIX + self.name

    @property
    def snapshot_path(self) -> str:
        """The path of the published snapshot, relative to the tenant directory."""
        return f"input/{self.name}/{self.name}_current.parquet"


INVENTORY = Feed(
    name="inventory",
    key=("location_code", "product_code", "date_id"),
    types={
        "location_code": CODE,
        "product_code": CODE,
        "date_id": INT,
        "stock_quantity": INT,
        "stock_quantity_unit": TEXT,
    },
    day_column="date_id",
)

LOCATION = Feed(
    name="location",
    key=("location_code",),
    types={
        "location_code": CODE,
        "location_desc": TEXT,
        "location_category_name": TEXT,
        "city": TEXT,
        "county": TEXT,
        "region_name": TEXT,
        "country": TEXT,
        "capacity": INT,
        "channel": TEXT,
    },
)

PASSENGER = Feed(
    name="passenger",
    key=("date_id", "region_name", "direction"),
    types={
        "date_id": INT,
        "region_name": TEXT,
        "direction": TEXT,
        "passenger_count": INT,
    },
)

# price_type is not in the key, so price types that share a key are deduplicated to one snapshot row.
PRICE = Feed(
    name="price",
    key=(
        "product_code",
        "channel",
        "location_code",
        "start_date_id",
        "end_date_id",
        "update_date_id",
    ),
    types={
        "product_code": CODE,
        "channel": TEXT,
        "location_code": CODE,
        "price_type": TEXT,
        "price": MONEY,
        "currency": TEXT,
        "start_date_id": INT,
        "end_date_id": INT,
        "update_date_id": INT,
        "price_unit": TEXT,
    },
    day_column="update_date_id",
)

PRODUCT = Feed(
    name="product",
    key=("product_code",),
    types={
        "product_code": CODE,
        "product_desc": TEXT,
        "status": TEXT,
        "product_brand": TEXT,
        "product_brand_type": TEXT,
        "create_date_id": INT,
        "activation_date_id": INT,
        "exit_date_id": INT,
        "hierarchy_1_code": CODE,
        "hierarchy_2_code": CODE,
        "hierarchy_3_code": CODE,
        "hierarchy_4_code": CODE,
        "hierarchy_1_desc": TEXT,
        "hierarchy_2_desc": TEXT,
        "hierarchy_3_desc": TEXT,
        "hierarchy_4_desc": TEXT,
        "product_year": INT,
        "limit_category_code": CODE,
        "limit_category_desc": TEXT,
        "arrival_limit": MEASURE,
        "arrival_unit_desc": TEXT,
        "departure_limit": MEASURE,
        "departure_unit_desc": TEXT,
        "main_measure_desc": TEXT,
        "main_measure_value": MEASURE,
        "category_code": CODE,
        "category_name": TEXT,
        "is_delist": FLAG,
        "product_color": TEXT,
        "alcohol_degree": MEASURE,
        "is_travelkit": FLAG,
    },
)

PRODUCT_MARKET_PRICE = Feed(
    name="product_market_price",
    key=("date_id", "product_code", "price_location_id"),
    types={
        "date_id": INT,
        "product_code": CODE,
        "price_location_id": CODE,
        "market_price_amount": MONEY,
    },
    day_column="date_id",
)

PROMOTION = Feed(
    name="promotion",
    key=(
        "receipt_date",
        "product_code",
        "promotion_id",
        "promotion_type_id",
        "promotion_code",
    ),
    types={
        "receipt_date": DATE,
        "product_code": CODE,
        "promotion_id": CODE,
        "promotion_type_id": TEXT,
        "promotion_code": TEXT,
        "promotion_name": TEXT,
        "promotion_description": TEXT,
        "quantity": INT,
        "discount_amount_sales": MONEY,
        "currency_code": TEXT,
        "integration_type_id": CODE,
    },
    day_column="receipt_date",
)

SALES = Feed(
    name="sales",
    key=("product_code", "location_code", "sales_date"),
    types={
        "product_code": CODE,
        "location_code": CODE,
        "sales_date": DATE,
        "sales_quantity": INT,
        "sales_quantity_unit": TEXT,
        "sales_revenue": MONEY,
        "purchase_amount": MONEY,
        "currency_code": TEXT,
    },
    day_column="sales_date",
)

SUPPLIER = Feed(
    name="supplier",
    key=("product_id", "supplier_code"),
    types={
        "product_id": CODE,
        "supplier_code": CODE,
        "supplier_name": TEXT,
        "leadtime": INT,
    },
)

EMPLOYEE_COUNT = Feed(
    name="employee_count",
    key=("region_name", "month_id"),
    types={"region_name": TEXT, "month_id": INT, "sales_staff_count": INT},
)

CASH_REGISTER_COUNT = Feed(
    name="cash_register_count",
    key=("location_code",),
    types={"location_code": CODE, "count_of_cash_register": INT},
)

LOCATION_AREA = Feed(
    name="location_area",
    key=("region_name", "direction"),
    types={"region_name": TEXT, "direction": TEXT, "store_area_m2": MEASURE},
)

FEEDS = (
    INVENTORY,
    LOCATION,
    PASSENGER,
    PRICE,
    PRODUCT,
    PRODUCT_MARKET_PRICE,
    PROMOTION,
    SALES,
    SUPPLIER,
    EMPLOYEE_COUNT,
    CASH_REGISTER_COUNT,
    LOCATION_AREA,
)


def feed_named(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name.lower():
            return feed
    raise ValueError(
        f"unknown feed {name!r}; the feeds are {[feed.name for feed in FEEDS]}"
    )
