"""Check frequent itemsets and product families against brute-force, set-based reference results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tallymart.operators import baskets
from tallymart.queries import analysis
from tallymart.queries.lines import load_conformed_lines
from tests.builders import conformed, make_line
from tests.comparison import assert_same_rows


def group_invoices_by_product(rows) -> dict[str, set[str]]:
    invoices = defaultdict(set)
    for row in rows:
        if row.is_sale:
            invoices[row.stock_code].add(row.invoice_no)
    return invoices


def brute_force_frequent_itemsets(
    rows, min_support: Fraction, min_baskets: int
) -> list[tuple]:
    invoices = group_invoices_by_product(rows)
    all_invoices = set().union(*invoices.values())
    itemsets, stack = [], [([], all_invoices)]
    while stack:
        codes, supporting_invoices = stack.pop()
        for code in invoices:
            shared = supporting_invoices & invoices[code]
            if (not codes or code > codes[-1]) and len(shared) >= max(
                min_baskets, min_support * len(all_invoices)
            ):
                itemsets.append(
                    (
                        [*codes, code],
                        len(codes) + 1,
                        len(shared),
                        len(shared) / len(all_invoices),
                    )
                )
                stack.append(([*codes, code], shared))
    return itemsets


def test_frequent_itemsets_match_brute_force_on_edge_cases(spark, awkward_dir):
    expected = brute_force_frequent_itemsets(
        load_conformed_lines(spark, awkward_dir).collect(), Fraction(1, 1000), 10
    )
    assert_same_rows(analysis.frequent_itemsets(spark, awkward_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_frequent_itemsets_with_bundle_large_basket_and_relative_support(spark):
    rng = random.Random(8)
    basket_items = [
        range(300),
        *[range(4)] * 9,
        *(rng.sample(range(12), rng.randint(1, 5)) for _ in range(90)),
    ]
    sales = [
        make_line(invoice_no=str(n), stock_code=f"P{item}")
        for n, items in enumerate(basket_items)
        for item in items
    ]
    lines = conformed(
        spark,
        [
            *sales,
            *sales[:50],
            make_line(invoice_no="returned", stock_code="P1", quantity=-1.0),
        ],
    )
    expected = brute_force_frequent_itemsets(lines.collect(), Fraction(1, 10), 2)
    assert max(size for _, size, *_ in expected) == 4
    assert_same_rows(
        baskets.mine_frequent_itemsets(lines, Fraction(1, 10), 2), expected
    )


def test_product_families_match_brute_force_on_edge_cases(spark, awkward_dir):
    rows = load_conformed_lines(spark, awkward_dir).collect()
    invoices = group_invoices_by_product(rows)
    family_by_code, degrees = {
        row.stock_code: {row.stock_code} for row in rows
    }, defaultdict(int)
    for code_a, code_b in combinations(invoices, 2):
        shared_count = len(invoices[code_a] & invoices[code_b])
        if shared_count >= 5 and 5 * shared_count >= len(
            invoices[code_a] | invoices[code_b]
        ):
            degrees[code_a] += 1
            degrees[code_b] += 1
            merged = family_by_code[code_a] | family_by_code[code_b]
            family_by_code |= dict.fromkeys(merged, merged)
    expected = [
        (
            code,
            min(members),
            len(members),
            degrees[code],
            sum(row.sales for row in rows if row.stock_code in members),
        )
        for code, members in family_by_code.items()
    ]
    assert max(map(len, family_by_code.values())) > 2
    assert_same_rows(analysis.product_families(spark, awkward_dir), expected)
