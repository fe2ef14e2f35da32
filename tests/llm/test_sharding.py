"""Test weighted hash tree sharding and minimal data movement when the layout changes."""

from collections import Counter, defaultdict

import pytest

from fleetledger.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import make_documents, make_edge_case_rows


def _shard_assignments(spark, *layouts) -> list[tuple]:
    return (
        spark.range(20_000)
        .select(*(shard_for_key("id", layout) for layout in layouts))
        .collect()
    )


def test_row_distribution_matches_shard_weights(spark):
    leaves = [(5, "a", "x", 1), (6, "a", "y", 3), (7, "b", "x", 4), (8, "c", "x", 0)]
    layout = [Shard(*leaf) for leaf in leaves]
    shares = {
        shard: n / 2500
        for (shard,), n in Counter(_shard_assignments(spark, layout)).items()
    }
    assert shares == pytest.approx({5: 1, 6: 3, 7: 4}, rel=0.06)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    assignments = _shard_assignments(
        spark, build_uniform_layout(40), build_uniform_layout(41)
    )
    moved = [after for before, after in assignments if before != after]
    assert {before for before, _ in assignments} == set(range(40))
    assert set(moved) == {40}
    assert len(moved) == pytest.approx(20_000 / 41, rel=0.15)


def test_increasing_shard_weight_moves_rows_only_into_its_subtree(spark):
    layout = build_uniform_layout(60)
    reweighted = [layout[0]._replace(weight=3), *layout[1:]]
    moves = {(a, b) for a, b in _shard_assignments(spark, layout, reweighted) if a != b}
    assert moves and all(after < 20 for _, after in moves)
    assert all(after < 5 for before, after in moves if before < 20)
    assert all(after == 0 for before, after in moves if before < 5)


def test_slots_are_contiguous_after_write(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((n, "text") for n in range(300)),
        *[(1, "copy")] * 150,
    ]
    assigned = assign_shards(
        make_documents(spark, rows, "slot", "row", "_slice"), build_uniform_layout(3)
    )
    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=100)
    stored = spark.read.parquet(str(tmp_path / "shards")).collect()
    slots_by_shard = defaultdict(list)
    for row in stored:
        slots_by_shard[row.shard].append(row.slot)
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(rows)
    assert {row.row for row in stored} == {"row"}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({row.shard for row in stored if row.doc_id == 1}) == 1


def test_accepts_empty_input_and_rejects_invalid_layouts(spark):
    assert assign_shards(make_documents(spark, []), build_uniform_layout(3)).isEmpty()
    for layout in (
        [],
        [Shard(0, "a", "x", -1)],
        [Shard(0, "a", "x"), Shard(0, "b", "x")],
    ):
        with pytest.raises(ValueError):
            shard_for_key("doc_id", layout)
