"""Check that renumbering sparse draw IDs preserves every draw and packs as tightly as dense IDs do."""

from oddsloom.operators.draws import pack_strips, with_dense_ids
from tests.support import assert_same_rows

N_DRAWS, N_UNITS = 6400, 3


def make_draw_cells(spark, *id_exprs):
    """Build draw cells with one contest per SQL expression, each deriving ``draw_id`` from the ``number`` column."""
    cells = spark.range(N_DRAWS * N_UNITS).selectExpr(
        f"id div {N_UNITS} AS number", f"id % {N_UNITS} AS unit_name"
    )
    return cells.selectExpr(
        "*",
        "'a' AS side",
        f"posexplode(array({', '.join(id_exprs)})) AS (contest_id, draw_id)",
    )


def test_renumbered_sparse_and_random_ids_pack_as_tightly_as_dense_ids(spark):
    cells = make_draw_cells(spark, "number - 640", "number * 1000", "xxhash64(number)")
    min_strips = N_DRAWS * N_UNITS // 64
    max_strips = N_DRAWS * N_UNITS
    assert_same_rows(
        pack_strips(cells).groupBy("contest_id").count(),
        [(0, min_strips), (1, max_strips), (2, max_strips)],
    )
    renumbered = with_dense_ids(cells)
    assert_same_rows(
        pack_strips(renumbered).groupBy("contest_id").count(),
        [(0, min_strips), (1, min_strips), (2, min_strips)],
    )
    assert renumbered.filter("contest_id = 0 AND draw_id != number - 640").isEmpty()


def test_large_contest_is_renumbered_one_to_one_across_shards(spark):
    renumbered = with_dense_ids(
        make_draw_cells(spark, "xxhash64(number)"), shard_draws=500
    ).collect()
    id_pairs = {(cell.number, cell.draw_id) for cell in renumbered}
    assert (
        len(renumbered) == N_DRAWS * N_UNITS
        and len(id_pairs) == len({draw_id for _, draw_id in id_pairs}) == N_DRAWS
    )
    assert len({draw_id >> 32 for _, draw_id in id_pairs}) > 8
    assert len({draw_id >> 6 for _, draw_id in id_pairs}) < 1.2 * N_DRAWS / 64


def test_dense_ids_are_not_renumbered(spark):
    cells = make_draw_cells(spark, "number", "number * 2")
    assert with_dense_ids(cells) is cells
