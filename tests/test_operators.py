"""Tests for the schema, deduplication, merge and join operators."""

from __future__ import annotations

from datetime import date

import pytest

from spotledger.datatypes import BIGINT, DATE, DOUBLE, STRING, fields, struct
from spotledger.operators import guarded_join, merge
from spotledger.operators.dedup import (
    coalesce_by_rank,
    deduplicate_by_rank,
    prefer_smallest,
)
from spotledger.operators.guarded_join import JOIN_MODES, Lookup, validate_lookups
from spotledger.operators.merge import (
    get_changed_cells,
    compare_rows,
    merge_rows,
    filter_by_keys,
)
from spotledger.operators.shape import (
    coerce_to_schema,
    conform_to_schema,
    with_pushdown_barrier,
    flatten_structs,
)
from spotledger.operators.skew import find_hot_keys, join_on, salted_join
from spotledger.plans.report import RunReport
from spotledger.storage.scratch import staged
from tests.builders import create_df, get_physical_plan, collect_sorted_tuples


class TestShape:
    def test_conform_adds_drops_renames_and_reorders_columns(self, spark):
        df = create_df(spark, "extra INT, userId INT, name STRING", [(1, 2, "")])
        conformed_df = conform_to_schema(
            df, struct(fields(STRING, "name"), fields(BIGINT, "userid missing"))
        )
        assert conformed_df.dtypes == [
            ("name", "string"),
            ("userid", "bigint"),
            ("missing", "bigint"),
        ]
        assert collect_sorted_tuples(conformed_df) == [("", 2, None)]

    def test_coerce_casts_values_to_target_types(self, spark):
        valid_row = ("-1.5", -1.5, "", "2025-01-01T23:00:00-03:00", 1.0)
        invalid_row = ("x", 1e30, " ", "x", float("nan"))
        source_schema = "a STRING, b DOUBLE, c STRING, d STRING, e DOUBLE"
        df = create_df(spark, source_schema, [valid_row, invalid_row])
        target_schema = struct(
            fields(BIGINT, "a b"),
            fields(STRING, "c"),
            fields(DATE, "d"),
            fields(DOUBLE, "e"),
        )
        assert collect_sorted_tuples(coerce_to_schema(df, target_schema)) == [
            (None, None, " ", None, None),
            (-2, -2, None, date(2025, 1, 2), 1.0),
        ]

    def test_flatten_names_columns_by_field_path(self, spark):
        df = spark.sql(
            "SELECT 1 id, struct(struct(2 AS Id) AS Firm, array(3) AS tags) AS client"
        )
        assert flatten_structs(df).columns == ["id", "client_firm_id", "client_tags"]
        assert flatten_structs(df, ".", keep_lists=False).columns == [
            "id",
            "client.firm.id",
        ]

    def test_rejects_column_name_collisions(self, spark):
        with pytest.raises(ValueError, match="client_id"):
            flatten_structs(
                spark.sql("SELECT 1 AS client_id, struct(2 AS id) AS client")
            )
        with pytest.raises(ValueError, match="userid"):
            conform_to_schema(
                spark.sql("SELECT 1 AS userId, 2 AS userid"),
                struct(fields(BIGINT, "userid")),
            )

    def test_pushdown_barrier_prevents_inlining_into_filters(self, spark):
        df = spark.range(9).selectExpr("id", "sha1(string(id)) AS digest")
        filtered_df = with_pushdown_barrier(df, "digest").filter(
            "digest > '1' AND digest < 'e'"
        )
        assert get_physical_plan(filtered_df).count("sha1(") == 1


class TestDedup:
    COLUMNS = "key INT, edited INT, arrival BIGINT, name STRING"
    ROWS = [
        (1, None, 1, "undated"),
        (1, 5, 3, "repeat"),
        (1, 5, -(2**63), None),
        (None, 1, 4, "x"),
    ]
    RANK = ["edited", prefer_smallest("arrival")]

    def test_deduplicate_keeps_top_ranked_row_including_nulls(self, spark):
        deduplicated_df = deduplicate_by_rank(
            create_df(spark, self.COLUMNS, self.ROWS), ["key"], self.RANK, ["name"]
        )
        assert collect_sorted_tuples(deduplicated_df) == [(None, "x"), (1, None)]
        assert "partial_max_by" in get_physical_plan(deduplicated_df)

    def test_coalesce_by_rank_skips_nulls(self, spark):
        coalesced_df = coalesce_by_rank(
            create_df(spark, self.COLUMNS, self.ROWS), ["key"], self.RANK, ["name"]
        )
        assert collect_sorted_tuples(coalesced_df) == [(None, "x"), (1, "repeat")]

    def test_deduplicate_requires_rank_columns(self, spark):
        with pytest.raises(ValueError, match="rank"):
            deduplicate_by_rank(create_df(spark, self.COLUMNS, self.ROWS), ["key"], [])


class TestMerge:
    @pytest.fixture
    def sides(self, spark):
        schema = "id INT, name STRING, size INT"
        stored = [(1, "a", 1), (2, "b", 2), (3, "", None), (4, None, None), (6, "f", 6)]
        incoming = [
            (1, None, 9),
            (2, None, 2),
            (3, None, None),
            (4, None, None),
            (5, None, None),
        ]
        return create_df(spark, schema, stored), create_df(spark, schema, incoming)

    def test_merge_ignores_null_updates_and_inserts_key_only_rows(self, sides):
        assert collect_sorted_tuples(merge_rows(*sides, "id")) == [
            (1, "a", 9, "update"),
            (2, "b", 2, "unchanged"),
            (3, "", None, "unchanged"),
            (4, None, None, "unchanged"),
            (5, None, None, "insert"),
        ]

    def test_compare_treats_only_empty_string_as_null(self, sides):
        assert collect_sorted_tuples(compare_rows(*sides, "id", ["size", "name"])) == [
            (1, "update", ["name", "size"]),
            (2, "update", ["name"]),
            (3, "unchanged", []),
            (4, "unchanged", []),
            (5, "insert", []),
            (6, "stored_only", []),
        ]

    def test_identical_tables_have_no_changed_cells(self, sides):
        assert get_changed_cells(sides[0], sides[0], "id").isEmpty()

    @pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
    def test_keys_are_broadcast_only_within_limit(
        self, as_if_large, monkeypatch, limit, broadcast
    ):
        monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", limit)
        keys_df = create_df(as_if_large, "id BIGINT", [(1,), (1,), (2,), (99,)])
        filtered_df = filter_by_keys(as_if_large.range(10), keys_df, "id")
        assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == broadcast
        assert collect_sorted_tuples(filtered_df) == [(1,), (2,)]

    def test_key_range_filter_is_pushed_down_to_scan(self, as_if_large):
        stored_df = staged(as_if_large.range(10))
        filtered_df = filter_by_keys(
            stored_df, create_df(as_if_large, "id BIGINT", [(7,), (9,), (None,)]), "id"
        )
        assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in get_physical_plan(
            filtered_df
        )
        assert filter_by_keys(
            stored_df, create_df(as_if_large, "id BIGINT", [(None,)]), "id"
        ).isEmpty()


class TestSpreadJoin:
    @pytest.fixture
    def facts(self, as_if_large):
        key = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
        return as_if_large.range(3_000).selectExpr("id", key)

    @pytest.fixture
    def lookup(self, as_if_large):
        rows = [(7, "hot"), (7, "twice"), (4, "cold"), (None, "null"), (-1, "unused")]
        return create_df(as_if_large, "key BIGINT, label STRING", rows)

    def test_sampling_estimates_hot_key_frequency(self, spark):
        facts_df = spark.range(3_000_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
        assert collect_sorted_tuples(find_hot_keys(facts_df, ["key"])) == [
            (-1, pytest.approx(4 * 16 / 3, abs=4))
        ]

    def test_hot_keys_include_null(self, facts):
        assert collect_sorted_tuples(find_hot_keys(facts, ["key"]), "key") == [
            (None,),
            (7,),
        ]
        assert find_hot_keys(facts, ["id"]) is None

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, facts, lookup, how, null_safe):
        joined_df = salted_join(
            facts, lookup, ["key"], how, spread_by="id", null_safe=null_safe
        )
        assert "_salt" in get_physical_plan(joined_df)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            join_on(facts, lookup, ["key"], how, null_safe)
        )

    def test_hot_key_is_split_across_partitions(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "32")
        facts_df = session.range(30_000).selectExpr(
            "id", "IF(id % 3 = 0, 7, id) AS key"
        )
        joined_df = salted_join(
            facts_df, session.range(99).toDF("key"), ["key"], "left", spread_by="id"
        )
        partition_sizes_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 3_000

    def test_rejects_full_outer_join(self, facts, lookup):
        with pytest.raises(ValueError, match="full"):
            salted_join(facts, lookup, ["key"], "full", spread_by="id")


class TestGuardedJoin:
    LEFT = [(1, 10), (2, 20), (3, None)]
    UNCHANGED = [(1, 10, None), (2, 20, None), (3, None, None)]

    def joined(self, spark, right_rows, how="left", key="key", columns=("label",)):
        report = RunReport()
        right_df = create_df(spark, f"{key} INT, label STRING", right_rows)
        [lookup] = validate_lookups(
            Lookup("labels", right_df, key, columns), warn=report.warning
        )
        joined_df = lookup.join(
            create_df(spark, "id INT, key INT", self.LEFT), how, spread_by="id"
        )
        return collect_sorted_tuples(joined_df), [
            entry.message for entry in report.entries
        ]

    @pytest.mark.parametrize("broadcast_rows", [10, 0])
    def test_supports_inner_left_right_and_outer_joins(
        self, as_if_large, monkeypatch, broadcast_rows
    ):
        monkeypatch.setattr(guarded_join, "MAX_BROADCAST_ROWS", broadcast_rows)
        matched = (1, 10, "a")
        null_matched = (3, None, "b")
        left_only = (2, 20, None)
        right_only = (None, 30, "c")
        expected = {
            "inner": [matched, null_matched],
            "left": [matched, left_only, null_matched],
            "right": [right_only, matched, null_matched],
            "outer": [right_only, matched, left_only, null_matched],
        }
        for how, rows in expected.items():
            assert self.joined(
                as_if_large, [(10, "a"), (None, "b"), (30, "c")], how
            ) == (rows, [])

    @pytest.mark.parametrize("repeated", [99, None])
    def test_rejects_lookup_with_duplicate_keys_for_all_join_types(
        self, spark, repeated
    ):
        for how in JOIN_MODES:
            rows, warnings = self.joined(
                spark, [(10, "a"), (repeated, "b"), (repeated, "c")], how
            )
            assert (rows, warnings) == (
                self.UNCHANGED,
                ["lookup refused: 1 values of key repeat"],
            )

    def test_missing_columns_warn_instead_of_failing(self, spark):
        rows, warnings = self.joined(spark, [(10, "a")], columns=["colour"])
        assert (rows, warnings) == (self.UNCHANGED, ["lookup refused: it lacks colour"])
        rows, warnings = self.joined(spark, [(10, "a")], key="code")
        assert rows == self.UNCHANGED
        assert warnings == ["lookup refused: the rows have no column code"]

    def test_lookup_cannot_overwrite_existing_column(self, spark):
        with pytest.raises(ValueError, match="overwrite id"):
            self.joined(spark, [], columns=["id"])
