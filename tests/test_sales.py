"""Tests for the sales sheet transformations on small inputs. All names are fictitious."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from spotledger import sales
from spotledger.sales.mirror import mirror_sales
from tests.builders import figures, make_records, collect_sorted_tuples


def make_rule(pattern, replacement, **conditions):
    return {
        "target": "plataforma",
        "pattern": pattern,
        "replacement": replacement,
        **conditions,
    }


def make_sale(day, sale_id, **values):
    return {"pulled_at": datetime(2025, 6, day), "sale_id": sale_id, **values}


def test_rules_chain_but_conditions_use_original_values(spark, make_inputs):
    rules = [
        make_rule("C", "too early"),
        make_rule("A.'\\", "B"),
        make_rule("B", "C", plataforma_pattern="A"),
        make_rule("GOV", None),
        make_rule("", "north", regiao_pattern="N"),
    ]
    sheet = [
        {"plataforma": "xA.'\\x"},
        {"plataforma": " B "},
        {"plataforma": "GOV", "regiao": "N"},
        {"plataforma": "GOV", "regiao": "N", "fonte_dados": "B"},
    ]
    inputs = make_inputs(relabel_rules=rules, sales_sheet=sheet)
    relabeled_df = sales.sales_platform_relabel(spark, inputs)
    assert collect_sorted_tuples(relabeled_df) == [
        (1, "C", 2),
        (2, "B", 0),
        (3, None, 1),
        (4, "north", 2),
    ]


def test_large_rule_set_is_applied_in_order(spark, make_inputs):
    rules = [
        make_rule(f"<{n}>", f"<{n + 1}>", plataforma_pattern="<0>")
        for n in range(10_001)
    ]
    sheet = [{"plataforma": "<0>"}, {"plataforma": "<9000>"}]
    inputs = make_inputs(relabel_rules=rules, sales_sheet=sheet)
    relabeled_df = sales.sales_platform_relabel(spark, inputs)
    assert collect_sorted_tuples(relabeled_df) == [
        (1, "<10001>", 10_001),
        (2, "<9000>", 0),
    ]


def test_last_matching_rule_sets_executive(spark, make_inputs):
    rules = [
        make_rule("VAGA", "JOSÉ", target="executivo", regiao_pattern="SUL"),
        make_rule("JOSÉ", " ANA ", target="executivo", plataforma_pattern="TV"),
        make_rule("GOV", None, target="executivo"),
        make_rule("", "of another target"),
    ]
    sheet = make_records(
        "executivo regiao plataforma",
        *[("A VAGA", "SUL", "TV"), ("VAGA", "SUL", None), ("VAGA ", None, "TV")],
        *[
            ("JOSE\u0301", "SUL", "TV"),
            ("GOV", None, None),
            ("", None, None),
            (None, "SUL", "TV"),
        ],
    )
    inputs = make_inputs(relabel_rules=rules, sales_sheet=sheet)
    relabeled_df = sales.sales_executive_relabel(spark, inputs)
    assert collect_sorted_tuples(relabeled_df) == [
        (1, "ANA", 2),
        (2, "JOSÉ", 1),
        (3, "VAGA", None),
        (4, "JOSE\u0301", None),
        (5, None, 3),
        (6, "", None),
        (7, None, None),
    ]


def test_exclusions_use_first_reason_and_deduplicate_only_remaining_rows(
    spark, make_inputs
):
    sheet = [
        make_sale(1, "a", regiao="ESP. CEDIDO", executivo="PERFORMANCE"),
        make_sale(1, "a", executivo="robot", praca="PROGRAMÁTICA"),
        make_sale(1, None, praca="PROGRAMÁTICA"),
        make_sale(1, "#REF!"),
        make_sale(1, "a", regiao="esp. cedido", executivo="PERFORMANCE "),
        make_sale(1, "a"),
        make_sale(2, "a"),
    ]
    rules = [make_rule("robot", "PERFORMANCE", target="executivo")]
    excluded_df = sales.sales_exclusions(
        spark, make_inputs(sales_sheet=sheet, relabel_rules=rules)
    )
    assert collect_sorted_tuples(excluded_df, "row_id", "reason") == [
        (1, "region"),
        (2, "executive"),
        (3, "place"),
        (4, "no_id"),
        (6, "repeated_id"),
    ]


def test_snapshot_without_ids_deletes_nothing(spark, make_inputs):
    sheet = [
        make_sale(1, "a"),
        make_sale(1, "a"),
        make_sale(1, "b"),
        make_sale(2, ""),
        make_sale(3, "a "),
        make_sale(4, "a"),
    ]
    assert collect_sorted_tuples(
        sales.sales_mirror_deletes(spark, make_inputs(sales_sheet=sheet))
    ) == [
        (datetime(2025, 6, 3), "a", datetime(2025, 6, 4)),
        (datetime(2025, 6, 3), "b", None),
        (datetime(2025, 6, 4), "a ", None),
    ]


def test_target_attainment_resets_each_year(spark, make_inputs):
    sheet = [
        make_sale(1, "earlier pull", mes_ano="01/2025", meta="99"),
        make_sale(2, "a", mes_ano="12/2024", meta="4", realizado="1"),
        make_sale(2, "b", mes_ano="01/2025", meta="x", realizado="2"),
        make_sale(2, "c", mes_ano="03/2025", meta="8", realizado="4", porcentagem="1%"),
        make_sale(2, "d", mes_ano="13/2025", meta="99"),
        make_sale(2, "e", mes_ano="3/2025", meta="99"),
    ]
    assert collect_sorted_tuples(
        sales.sales_target_attainment(spark, make_inputs(sales_sheet=sheet))
    ) == [
        (date(2024, 12, 1), None, 4, 1, 4, 1, 0.25),
        (date(2025, 1, 1), None, 0, 2, 0, 2, None),
        (date(2025, 3, 1), None, 8, 4, 8, 6, 0.5),
    ]


def test_unmatched_labels_report_lookup_keys(spark, make_inputs):
    sheet = [
        make_sale(1, "a", executivo=" ", plataforma=" TV", praca="Sul ", realizado="1"),
        make_sale(1, "b", plataforma="tv ", praca="INSTITUC. SUL", realizado="x"),
    ]
    lookups = [{"kind": "channel", "channel_id": 1, "name": "TV "}]
    unmatched_df = sales.sales_unmatched_labels(
        spark, make_inputs(sales_sheet=sheet, lookups=lookups)
    )
    assert collect_sorted_tuples(unmatched_df) == [
        ("channel", "tv", 1, 0),
        ("pipeline", "INSTITUCIONAL", 1, 0),
        ("pipeline", "Sul ", 1, 1),
        ("user", None, 2, 1),
    ]


def test_sheet_vs_dues_channel_join_is_null_safe(spark, make_inputs):
    inputs = make_inputs(
        sales_sheet=[
            make_sale(1, "a", mes_ano="01/2025", realizado="10"),
            make_sale(1, "b", mes_ano="02/2025", realizado="x"),
        ],
        stored_deals=[{"iswon": True}, {}],
        stored_dues=make_records(
            "main_id channel_id duedate netvalue",
            *[(1, None, date(2025, 1, 31), 4), (1, 5, date(2025, 1, 2), 3)],
            *[(2, None, date(2025, 1, 2), 99), (1, None, None, 99)],
        ),
    )
    assert collect_sorted_tuples(sales.sheet_vs_dues(spark, inputs)) == [
        (date(2025, 1, 1), None, 10, 4, 6),
        (date(2025, 1, 1), 5, None, 3, -3),
        (date(2025, 2, 1), None, 0, None, 0),
    ]


def test_load_parses_amounts_and_maps_institutional_pipeline(spark, make_inputs):
    inputs = make_inputs(
        lookups=[
            {"kind": "user", "user_id": 24436, "name": "Zoé", "lastname": "Vaz"},
            {"kind": "pipeline", "pipeline_id": 9, "name": "INSTITUCIONAL"},
        ],
        sales_sheet=[
            make_sale(
                1, "a", executivo=" ZOÉ VAZ\xa0", meta="#REF!", realizado="1.005"
            ),
            make_sale(1, "b", praca="INSTITUC. SUL", meta="", realizado="1.250,00"),
            make_sale(1, "c", praca="INSTITUC", executivo=" PERFORMANCE"),
            make_sale(1, "d", executivo="PERFORMANCE"),
        ],
    )
    loaded_df = sales.sales_sheet_load(spark, inputs)
    assert collect_sorted_tuples(
        loaded_df, "sale_id", "user_id", "pipeline_id", "meta", "realizado"
    ) == [
        ("a", 24436, 9, 0, Decimal("1.01")),
        ("b", None, 9, 0, None),
        ("c", None, None, 0, 0),
    ]


def test_mirror_resumes_across_runs_and_ignores_empty_snapshot(make_run):
    sheet = [
        make_sale(1, "stays", produto="p"),
        make_sale(1, "returns", produto="q"),
        make_sale(2, "stays"),
    ]
    first_run = make_run(sales_sheet=sheet)
    first_run.apply(mirror_sales)
    assert figures(first_run.report, "mirror_sales")[:2] == [
        {"inserted": 2, "updated": 0, "deleted": 0},
        {"inserted": 0, "updated": 0, "deleted": 1},
    ]

    sheet += [make_sale(3, "#REF!")]
    assert collect_sorted_tuples(
        make_run(sales_sheet=sheet).apply(mirror_sales).rows(), "sale_id"
    ) == [("stays",)]

    last_run = make_run(
        sales_sheet=[*sheet, make_sale(4, "stays", meta="5"), make_sale(4, "returns")]
    )
    mirrored_rows = collect_sorted_tuples(
        last_run.apply(mirror_sales).rows(), "sale_id", "produto", "meta"
    )
    assert mirrored_rows == [("returns", None, 0), ("stays", "p", 5)]
    assert figures(last_run.report, "mirror_sales")[0] == {
        "inserted": 1,
        "updated": 1,
        "deleted": 0,
    }
