"""Market reports, approximate aggregations and models built on the published tables."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.analytics import activity, history, prices, sales, sketches
from deedflow.models import forecast, property_types, segments, valuation
from deedflow.plans.publish import publish_views
from deedflow.scaling.checkpoints import create_scratch_dir
from deedflow.sources.dataset import read_published, read_table
from deedflow.sources.revisions import RevisionStore


def sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per sale without double-counting the price repeated on each parcel row."""
    return sales.sale_totals(read_published(spark, data_dir))


def commune_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles per commune, property type and year."""
    return prices.commune_yearly_prices(_read_mutations(spark, data_dir))


def land_price_per_square_metre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the land price per square metre across departments and property types."""
    return prices.land_prices(read_published(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each department and property type, such as nominal prices and likely typos."""
    return prices.price_outliers(_read_mutations(spark, data_dir))


def land_use_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the land sold by department, year and land use, with subtotals."""
    return activity.land_use_rollup(read_published(spark, data_dir))


def monthly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series of sales and turnover per department."""
    return activity.monthly_sales_trend(_read_mutations(spark, data_dir))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, then build a sales cube by year, property type and transfer type."""
    publish_views(read_published(spark, data_dir))
    return activity.market_cube(spark)


def top_sales_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive sales per department and year."""
    return activity.top_sales(_read_mutations(spark, data_dir))


def street_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales activity per street, merging spelling variants."""
    return activity.street_directory(_read_mutations(spark, data_dir))


def parcel_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's holding periods, with purchase price, resale price and duration."""
    return history.holding_periods(_read_mutations(spark, data_dir))


def previous_published_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each staged parcel sale to that parcel's most recent prior published sale."""
    return history.join_previous_sales(
        read_table(spark, data_dir, "staged_mutations"),
        _read_mutations(spark, data_dir),
    )


def linked_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of parcels linked, directly or transitively, by shared sales."""
    return history.parcel_components(_read_mutations(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly repeat-sales price index, which controls for changes in the mix of properties sold."""
    return history.repeat_sales_index(_read_mutations(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per department and nationwide."""
    return sketches.price_percentiles(_read_mutations(spark, data_dir))


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per department and year, then merge them to estimate distinct parcel and sale counts."""
    with RevisionStore(
        spark, create_scratch_dir(spark, "summaries")
    ).begin() as revision:
        stored_sketches = revision.write(
            "summaries",
            sketches.build_distinct_count_sketches(_read_mutations(spark, data_dir)),
        )
    return sketches.merge_distinct_count_sketches(stored_sketches)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: communes, postcodes and parcels with a disproportionate share of the rows."""
    return sketches.find_heavy_hitters(
        _read_mutations(spark, data_dir), ["commune", "codepostal", "idpar"]
    )


def learn_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for sales since 2024 with a model trained on earlier sales. Print model and baseline errors."""
    return valuation.value_sales(read_published(spark, data_dir)).report()


def learn_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the property type of unlabelled sales and sales since 2024. Print model and baseline accuracy."""
    return property_types.infer_property_types(read_published(spark, data_dir)).report()


def commune_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into four market segments by price level and share of flats."""
    return segments.segment_communes(_read_mutations(spark, data_dir))


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly sales per department for 2025. Print model and baseline errors."""
    return forecast.forecast_sales(_read_mutations(spark, data_dir), year=2025).report()


def _read_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_mutations")
