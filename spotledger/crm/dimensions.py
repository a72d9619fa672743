"""Dimension tables that the CRM provides only as records nested in deals, proposals and clients.

Each is extracted the same way: explode all occurrences and keep the highest-ranked row per id.
A single scan of a feed extracts all its dimensions and reads only the nested columns they need.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotledger import policy, tables
from spotledger.crm.records import SOURCE_PRIORITY_ORDER, EDITED_AT
from spotledger.datatypes import BIGINT, BOOLEAN, STRING, fields, struct
from spotledger.functions.expressions import literal, map_value
from spotledger.functions.text import strip_whitespace
from spotledger.operators.dedup import deduplicate_by_rank
from spotledger.operators.shape import (
    coerce_to_schema,
    conform_to_schema,
    with_pushdown_barrier,
    union_all,
)
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, Step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import staged
from spotledger.storage.warehouse import Snapshot, Table
from spotledger.storage.writes import upsert


def _item_struct_exprs(field_name: str, *item_arrays: str) -> list[str]:
    """Build expressions that extract the ``field_name`` struct from proposal items with an id."""
    return [
        f"zip_with({items}.id, {items}.{field_name}, (item, entry) -> IF(item IS NULL, NULL, entry))"
        for items in item_arrays
    ]


# Array-of-struct expressions that extract each dimension from its feed, highest priority first.
_DIMENSION_SOURCES: dict[str, dict[Table, list[str]]] = {
    "deal_feed": {
        tables.PIPELINES: ["array(pipeline)"],
        tables.PIPELINE_STEPS: ["array(pipelinestep)"],
        tables.COMPANIES: ["array(company)"],
        tables.DEAL_TYPES: ["array(dealtype)"],
        tables.PERSONS: ["array(person)"],
        tables.PRODUCTS: ["arrays_zip(products.id, products.name)"],
    },
    "proposal_feed": {
        tables.CHANNELS: _item_struct_exprs("channel", "items", "itemsdigital"),
        tables.LOCATIONS: _item_struct_exprs("displaylocation", "items"),
        tables.FORMATS: _item_struct_exprs("format", "items", "itemsdigital"),
        tables.PROGRAMS: _item_struct_exprs("program", "items"),
    },
    "organization_feed": {
        tables.SEGMENTS: ["segments"],
        tables.PORTFOLIOS: ["customerportfolios"],
    },
}


def feed_catalog(inputs: Inputs, feed_name: str) -> DataFrame:
    """Return the highest-ranked record per ``dimension`` and ``id`` from a single scan of a feed.

    Each row has the ``LINEAGE_COLUMNS`` and the raw fields of all dimensions. Fields that do not
    belong to the row's dimension are null.
    """
    feed = inputs.read(feed_name)
    sources = [
        (table, rank, array_expr)
        for table, array_exprs in _DIMENSION_SOURCES[feed_name].items()
        for rank, array_expr in enumerate(array_exprs)
    ]
    source_arrays = feed.selectExpr(*(array_expr for _, _, array_expr in sources))
    fields_per_source = [
        column.dataType.elementType.names for column in source_arrays.schema
    ]
    all_fields = sorted(set().union(*fields_per_source))
    aligned_exprs = []
    for (table, rank, array_expr), source_fields in zip(sources, fields_per_source):
        field_exprs = [
            f"{literal(table.name)} AS dimension",
            f"{rank} AS source_rank",
            "position",
        ]
        field_exprs += [
            f"{f'entry.{name}' if name in source_fields else 'NULL'} AS {name}"
            for name in all_fields
        ]
        aligned_expr = f"transform({array_expr}, (entry, position) -> struct({', '.join(field_exprs)}))"
        aligned_exprs.append(f"coalesce({aligned_expr}, array())")
    records = feed.selectExpr(
        EDITED_AT, "record_id", f"concat({', '.join(aligned_exprs)}) AS entries"
    )
    exploded = with_pushdown_barrier(records, "entries").selectExpr(
        "* EXCEPT (entries)", "inline(entries)"
    )
    return staged(
        deduplicate_by_rank(
            exploded.filter("id IS NOT NULL"),
            ["id", "dimension"],
            SOURCE_PRIORITY_ORDER,
        )
    )


def _make_dimension_step(
    table: Table,
    transform: Callable[[DataFrame, Inputs], DataFrame] = lambda entries, _: entries,
) -> Step:
    [feed_name] = (
        name for name, sources in _DIMENSION_SOURCES.items() if table in sources
    )

    def sync(run: Run, stored: Snapshot) -> Snapshot:
        catalog = run.once(feed_catalog, run.inputs, feed_name)
        entries = transform(
            catalog.filter(f"dimension = {literal(table.name)}"), run.inputs
        )
        return upsert(
            stored,
            coerce_to_schema(entries.withColumnRenamed("id", table.key), table.schema),
        )

    return Step(f"sync_{table.name}", table, sync)


def _normalize_channels(entries: DataFrame, inputs: Inputs) -> DataFrame:
    remapped = entries.selectExpr(
        "* EXCEPT (id)", f"{map_value('id', policy.RETIRED_CHANNELS)} AS id"
    )
    return deduplicate_by_rank(remapped, ["id"], SOURCE_PRIORITY_ORDER).selectExpr(
        "id",
        f"{map_value('id', policy.CHANNEL_NAMES, strip_whitespace('name'))} AS channel_name",
        f"{map_value('id', policy.CHANNEL_INITIALS, 'initials')} AS channel_initials",
    )


def _with_geotargets(entries: DataFrame, inputs: Inputs) -> DataFrame:
    geotargets = inputs.lookup("geotarget").selectExpr(
        "displaylocation_id AS id",
        "name",
        "initials",
        "1 AS source_rank",
        "entry_id AS record_id",
    )
    return deduplicate_by_rank(
        union_all([entries, geotargets.filter("id IS NOT NULL")]),
        ["id"],
        SOURCE_PRIORITY_ORDER,
    )


def _normalize_portfolios(entries: DataFrame, inputs: Inputs) -> DataFrame:
    return entries.selectExpr(
        "*",
        f"{map_value('companyid', policy.RETIRED_COMPANIES)} AS company_id",
        "lastupdatedate AS atualizacao_data",
    )


sync_pipelines = _make_dimension_step(tables.PIPELINES)
sync_pipeline_steps = _make_dimension_step(tables.PIPELINE_STEPS)
sync_companies = _make_dimension_step(tables.COMPANIES)
sync_deal_types = _make_dimension_step(tables.DEAL_TYPES)
sync_persons = _make_dimension_step(tables.PERSONS)
sync_products = _make_dimension_step(tables.PRODUCTS)
sync_channels = _make_dimension_step(tables.CHANNELS, _normalize_channels)
sync_locations = _make_dimension_step(tables.LOCATIONS, _with_geotargets)
sync_formats = _make_dimension_step(tables.FORMATS)
sync_programs = _make_dimension_step(tables.PROGRAMS)
sync_segments = _make_dimension_step(tables.SEGMENTS)
sync_portfolios = _make_dimension_step(tables.PORTFOLIOS, _normalize_portfolios)


def funnel_step_dim(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the funnel step dimension, including step order and goals, from the deal feed."""
    return create_trial_run(spark, data_dir).apply(sync_pipeline_steps).rows()


def channel_dim(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the channel dimension from proposal items, mapping retired ids to their successors."""
    return create_trial_run(spark, data_dir).apply(sync_channels).rows()


def segment_dim(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the market segment dimension from the organization feed."""
    return create_trial_run(spark, data_dir).apply(sync_segments).rows()


def portfolio_dim(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the dimension of sellers' client portfolios from the organization feed."""
    return create_trial_run(spark, data_dir).apply(sync_portfolios).rows()


def deal_dimensions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the union of the funnel, company, deal type, contact person and product dimensions."""
    steps = [
        sync_pipelines,
        sync_companies,
        sync_deal_types,
        sync_persons,
        sync_products,
    ]
    column_renames = {
        "title": "name",
        "description": "name",
        "cnpjcpf": "tax_id",
        "cpf": "tax_id",
    }
    attribute_schema = struct(
        fields(STRING, "name tax_id"), fields(BOOLEAN, "isactive isdeleted")
    )
    return _sync_and_union(
        create_trial_run(spark, data_dir), steps, column_renames, attribute_schema
    )


def media_dimensions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the union of the display location, format and program dimensions."""
    steps = [sync_locations, sync_formats, sync_programs]
    attribute_schema = struct(fields(STRING, "name initials"))
    return _sync_and_union(
        create_trial_run(spark, data_dir), steps, {}, attribute_schema
    )


def _sync_and_union(
    run: Run,
    steps: list[Step],
    column_renames: Mapping[str, str],
    attribute_schema: StructType,
) -> DataFrame:
    schema = struct(fields(STRING, "dimension"), fields(BIGINT, "id"), attribute_schema)

    def sync_dimension(step: Step) -> DataFrame:
        df = (
            run.apply(step)
            .rows()
            .withColumnsRenamed({step.table.key: "id", **column_renames})
        )
        return conform_to_schema(
            df.selectExpr("*", f"{literal(step.table.name)} AS dimension"), schema
        )

    return union_all(run.concurrently(sync_dimension, steps))
