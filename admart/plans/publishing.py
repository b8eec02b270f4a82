"""Publish all four layers to the catalog so other sessions and tools can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from admart.feeds import FEEDS, MONEY, UNIFIED_COLUMNS, UNIFIED_VIEW, Feed
from admart.operators.conform import ad_rows
from admart.plans.loads import AUDIT_LAYER, RAW_LAYER
from admart.plans.model import (
    INTERMEDIATE_LAYER,
    MARTS,
    MARTS_LAYER,
    STAGING_LAYER,
    compute_control_totals,
    store_marts,
)
from admart.runtime import in_parallel, create_local_dataframe
from admart.sources.tables import read_raw_feeds
from admart.sources.warehouse import Warehouse, quote_identifier

LAYERS = {
    RAW_LAYER: [feed.raw_table for feed in FEEDS],
    STAGING_LAYER: [feed.staging_view for feed in FEEDS],
    INTERMEDIATE_LAYER: [UNIFIED_VIEW],
    MARTS_LAYER: list(MARTS),
}
REPORT_TABLE = "published_relations"


def publish_catalog_layers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    schema_prefix: str = "",
) -> DataFrame:
    """Publish the raw tables, four views and marts as permanent relations, one schema per layer.

    The views are not materialized, so new raw rows appear in them immediately and in the marts
    after the next run. The returned report describes the relations as seen from a new session.
    They outlive this application only if the catalog is backed by a metastore.
    """
    raw_feeds = read_raw_feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    schemas = {layer: schema_prefix + layer for layer in LAYERS}

    def write_raw_tables() -> None:
        # A load job may have already written the raw tables to this warehouse.
        if not warehouse.files.same_place(str(source_dir), warehouse.folder(RAW_LAYER)):
            in_parallel(
                spark,
                lambda feed: warehouse.write(
                    RAW_LAYER, feed.raw_table, raw_feeds[feed]
                ),
                raw_feeds,
            )

    steps = [write_raw_tables, lambda: store_marts(ad_rows(raw_feeds), warehouse)]
    in_parallel(spark, lambda step: step(), steps)
    for layer in (RAW_LAYER, MARTS_LAYER):
        warehouse.register(layer, LAYERS[layer], schemas[layer])
    for feed in FEEDS:
        query = _build_staging_query(feed, schemas[RAW_LAYER])
        warehouse.register_view(feed.staging_view, query, schemas[STAGING_LAYER])
    query = " UNION ALL ".join(
        _build_unified_query(feed, schemas[STAGING_LAYER]) for feed in FEEDS
    )
    warehouse.register_view(UNIFIED_VIEW, query, schemas[INTERMEDIATE_LAYER])

    report_df = _describe_published_relations(spark.newSession(), schemas)
    warehouse.write(AUDIT_LAYER, REPORT_TABLE, report_df)
    return warehouse.read(AUDIT_LAYER, REPORT_TABLE, report_df.schema)


def _build_staging_query(feed: Feed, raw_schema: str) -> str:
    values = {"platform": f"'{feed.platform}'", **feed.raw_names}
    return _build_typed_select(values, quote_identifier(raw_schema, feed.raw_table))


def _build_unified_query(feed: Feed, staging_schema: str) -> str:
    feed_columns = ("platform", *feed.raw_names)
    values = {
        name: name if name in feed_columns else "NULL" for name in UNIFIED_COLUMNS
    }
    return _build_typed_select(
        values, quote_identifier(staging_schema, feed.staging_view)
    )


def _build_typed_select(values: dict[str, str], relation: str) -> str:
    """Build a SELECT of the unified columns in `values`, in schema order, cast to staging types."""
    columns = [
        f"CAST({values[name]} AS {'double' if data_type == MONEY else data_type}) AS {name}"
        for name, data_type in UNIFIED_COLUMNS.items()
        if name in values
    ]
    return f"SELECT {', '.join(columns)} FROM {relation}"


def _describe_published_relations(
    session: SparkSession, schemas: dict[str, str]
) -> DataFrame:
    relations = [
        (name, layer, quote_identifier(schemas[layer], name))
        for layer in LAYERS
        for name in LAYERS[layer]
    ]
    metadata_rows = [
        (
            name,
            layer,
            (
                "view"
                if session.catalog.getTable(identifier).tableType == "VIEW"
                else "table"
            ),
        )
        for name, layer, identifier in relations
    ]
    metadata_df = create_local_dataframe(
        session, metadata_rows, "relation string, layer string, stored_as string"
    )
    totals_df = compute_control_totals(
        {name: session.table(identifier) for name, _, identifier in relations}
    )
    return totals_df.join(broadcast(metadata_df), "relation").select(
        *metadata_df.columns, "column_count", "row_count", "spend"
    )
