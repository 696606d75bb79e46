import datetime as dt
from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from tradeyard.plans import loads
from tradeyard.plans.zone import LandingZone
from tradeyard.schemas import PROCESSED_SCHEMA

rows_strategy = st.dictionaries(
    st.integers(min_value=-5, max_value=30),
    st.one_of(st.none(), st.decimals(min_value=-100, max_value=100, places=2, allow_nan=False)),
    max_size=12,
)


def table(spark, rows):
    data = [(k, "S", v, 1, dt.datetime(2026, 4, 1), Decimal("10000"), "20260401") for k, v in rows.items()]
    return spark.createDataFrame(data, PROCESSED_SCHEMA)


def test_order_value_never_below_floor(spark):
    rows = LandingZone(spark, data_dir("sf0.01")).curation.processed
    assert rows.filter(F.col("order_value") < 10000).isEmpty()
