"""Test name matching, peer search and lot matching against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter, deque
from datetime import timedelta

import pytest

from tallyworth.analytics import lots, names, similarity
from tallyworth.operators.positions import daily_flows
from tallyworth.operators.prices import accepted_prices
from tests.rows import (
    collect_multiset,
    make_multiset,
    day,
    entry,
    make_dataframe,
    listing,
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_misspelled_names_match_brute_force_search(spark):
    rng = random.Random(0)
    alphabet = "abcAÉé𝄞 \t\N{NO-BREAK SPACE}"
    normalisation_map = str.maketrans("A", "a", " \t\N{NO-BREAK SPACE}")

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(6)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    listed_names = {
        portfolio_id: [
            "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
            for _ in range(12)
        ]
        for portfolio_id, length_limit in enumerate([4, 8, 14, 40])
    }
    entry_counts = Counter(
        (portfolio_id, add_typos(name))
        for portfolio_id, known_names in listed_names.items()
        for name in known_names * 25
    )
    entry_counts[9, "abc"] += 1

    expected = Counter()
    for (portfolio_id, name), entry_count in entry_counts.items():
        known_names = listed_names.get(portfolio_id, [])
        candidates = [
            (
                edit_distance(
                    name.translate(normalisation_map),
                    known.translate(normalisation_map),
                ),
                known,
            )
            for known in known_names
        ]
        distance, nearest = min(
            (match for match in candidates if match[0] <= 2), default=(None, None)
        )
        if name not in known_names:
            expected[portfolio_id, name, entry_count, nearest, distance] = 1

    ledger_rows = [
        entry(None, name, 1, portfolio_id=portfolio_id)
        for portfolio_id, name in entry_counts.elements()
    ]
    ledger_rows += [
        entry(None, "ignored", 1, unit_type=unit_type)
        for unit_type in ("dollars", None)
    ]
    ledger_rows.append(entry(None, None, 1))
    asset_rows = [
        listing(name, None, portfolio_id=portfolio_id)
        for portfolio_id in listed_names
        for name in [*listed_names[portfolio_id], None]
    ]
    actual_df = names.find_misspelled_asset_names(
        make_dataframe(spark, "ledger_entries", ledger_rows),
        make_dataframe(spark, "asset_info", asset_rows * 2),
    )
    assert collect_multiset(actual_df) == expected
    assert {row[-1] for row in expected} == {0, 1, 2, None}


def test_identity_resolution_does_not_link_name_to_identical_code(spark):
    rows = [
        listing("Old", "B"),
        listing(" old ", "c"),
        listing("New", "C"),
        listing("B", "A"),
    ]
    rows += [listing("New", "D", portfolio_id=2), listing(" ", "A"), listing(" ", "D")]
    identities_df = names.resolve_asset_identities(
        make_dataframe(spark, "asset_info", rows)
    )
    assert collect_multiset(identities_df) == make_multiset(
        ("A", "A", 1, 1, 1), *[(code, "B", 3, 2, 2) for code in "BCD"]
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_peer_search_returns_peer_with_highest_jaccard_similarity(spark, seed):
    rng = random.Random(seed)

    def sample_code() -> str:
        return f"C{int(400 ** rng.random())}"

    code_sets = [{f"C{number}" for number in range(3000)}]
    for size in [*range(1, 45), *range(1, 14), 70, 150]:
        base_codes = set()
        while len(base_codes) < size:
            base_codes.add(sample_code())
        for _ in range(4):
            subset = rng.sample(
                sorted(base_codes), rng.choice([size, rng.randint(size // 3, size)])
            )
            code_sets.append(
                {
                    *subset,
                    *[sample_code() for _ in range(rng.choice([0, 1, size // 3]))],
                }
            )

    def jaccard(left_id: int, right_id: int) -> float:
        return len(code_sets[left_id] & code_sets[right_id]) / len(
            code_sets[left_id] | code_sets[right_id]
        )

    eligible_ids = [
        portfolio_id for portfolio_id, codes in enumerate(code_sets) if len(codes) >= 3
    ]
    best_scores = {
        portfolio_id: max(
            jaccard(portfolio_id, other_id)
            for other_id in eligible_ids
            if other_id != portfolio_id
        )
        for portfolio_id in eligible_ids
    }
    rows = [
        listing("x", code, portfolio_id=portfolio_id)
        for portfolio_id, codes in enumerate(code_sets)
        for code in codes
    ]
    rows += [
        *rows[::3],
        *[
            listing("x", None, portfolio_id=portfolio_id)
            for portfolio_id in range(len(code_sets))
        ],
    ]
    actual = similarity.find_similar_portfolios(
        make_dataframe(spark, "asset_info", rows)
    ).collect()

    assert sorted((row.portfolio_id, row.similarity) for row in actual) == [
        (portfolio_id, score)
        for portfolio_id, score in best_scores.items()
        if score >= 0.5
    ]
    for portfolio_id, peer_id, shared_count, score in actual:
        assert peer_id != portfolio_id and peer_id in best_scores
        assert (shared_count, score) == (
            len(code_sets[portfolio_id] & code_sets[peer_id]),
            jaccard(portfolio_id, peer_id),
        )


def test_lots_match_reference_fifo_queue(spark):
    rng = random.Random(0)
    ledger_rows = []
    expected_matches = Counter()
    expected_open_lots = Counter()
    for name in "ABCDEFGH":
        queue = deque()
        for day_offset in range(40):
            date = day("2020-01-01") + timedelta(days=day_offset)
            qty = rng.randint(-5, 5)
            ledger_rows += [
                entry(date, name, qty + 3),
                entry(date, name, -3),
                entry(date, name, None),
            ]
            if qty > 0:
                queue.append([date, qty])
            while qty < 0 and queue:
                matched_qty = min(-qty, queue[0][1])
                expected_matches[name, date, queue[0][0], matched_qty] = 1
                qty, queue[0][1] = qty + matched_qty, queue[0][1] - matched_qty
                if queue[0][1] == 0:
                    queue.popleft()
        expected_open_lots.update((name, *lot) for lot in queue)

    flows_df = daily_flows(make_dataframe(spark, "ledger_entries", ledger_rows))
    prices_df = accepted_prices(make_dataframe(spark, "asset_values", []))
    realised_df = lots.compute_fifo_realised_gains(flows_df, prices_df)
    assert (
        collect_multiset(realised_df, "name", "sell_date", "buy_date", "qty")
        == expected_matches
    )
    assert (
        collect_multiset(
            lots.get_open_lots(flows_df, prices_df), "name", "buy_date", "qty_left"
        )
        == expected_open_lots
    )
