"""Queries that run the models on a dataset's history. Predictive models are backtested on its last months."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import categories, customer_outlook, forecast, recommend, segments
from tillbook.sources.dataset import history


def predict_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend in the last six months."""
    return customer_outlook.backtest_customer_value(history(spark, data_dir))


def predict_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repurchase probability and actual outcome for each customer active in the second-to-last month."""
    return customer_outlook.backtest_retention(history(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(history(spark, data_dir))


def forecast_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's forecast and actual revenue in the last three months."""
    return forecast.backtest_country_revenue(history(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommended products per customer, and whether each was bought in the last three months."""
    return recommend.backtest_recommendations(history(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code with its learned category, and that category's size, revenue and share."""
    return categories.with_category_totals(
        categories.categorise_products(history(spark, data_dir))
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock code count, revenue and share of each learned category."""
    return categories.revenue_by_category(
        categories.categorise_products(history(spark, data_dir))
    )
