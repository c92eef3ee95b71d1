"""Management trees over manager links, by pointer doubling.

Each employee points at its manager when the manager is a current employee
and at nothing otherwise.  Walking the links one step per Spark job would
take as many jobs as the deepest chain; pointer doubling instead replaces
every pointer by its pointer's pointer each round, so ``log2(depth)`` rounds
of joins suffice and no employee's chain is ever gathered in one place.
Every round's state is checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor recompute only the last round.

Links may form cycles (including self-management).  Employees on a cycle,
and those whose chain runs into one, have no depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def links(employees: DataFrame) -> DataFrame:
    """(empno, mgr, parent): parent is mgr when mgr is a current employee's empno, else null."""
    ids = employees.select(F.col("empno").alias("_mgr_id"))
    return (
        employees.select("empno", "mgr")
        .join(ids, F.col("mgr") == F.col("_mgr_id"), "left")
        .select("empno", "mgr", F.col("_mgr_id").alias("parent"))
    )


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def depth_and_top(employees: DataFrame) -> DataFrame:
    """Per employee: mgr, depth (0 at the top) and the top employee reached; null for cycles."""
    return _depths(_cut(links(employees)))


def _depths(lk: DataFrame) -> DataFrame:
    """Depth and top per employee from checkpointed links (empno, mgr, parent).

    State per unresolved employee: a pointer ``ptr`` to an ancestor and the
    distance ``dist`` to it.  A round resolves every employee whose pointer
    reaches a resolved one and doubles the pointers of the rest.  When a
    round resolves nobody, every remaining employee is on or leads into a
    cycle: the unresolved employee nearest the top on any chain with a top
    would otherwise have resolved.
    """
    resolved = _cut(
        lk.where(F.col("parent").isNull()).select(
            "empno", F.lit(0).alias("depth"), F.col("empno").alias("top_empno")
        )
    )
    todo = _cut(
        lk.where(F.col("parent").isNotNull()).select(
            "empno", F.col("parent").alias("ptr"), F.lit(1).alias("dist")
        )
    )
    known = resolved
    while True:
        # One checkpointed step per round: employees whose pointer reaches a resolved one get
        # their depth; the others double their pointer through the unresolved set.
        hop = todo.select(F.col("empno").alias("ptr"), F.col("ptr").alias("_ptr2"), F.col("dist").alias("_dist2"))
        step = _cut(
            todo.join(
                known.select(F.col("empno").alias("ptr"), F.col("depth").alias("_d"), F.col("top_empno").alias("_top")),
                "ptr",
                "left",
            )
            .join(hop, "ptr", "left")
            .select(
                "empno",
                (F.col("dist") + F.col("_d")).alias("depth"),
                F.col("_top").alias("top_empno"),
                F.coalesce(F.col("_ptr2"), F.col("ptr")).alias("ptr"),
                (F.col("dist") + F.coalesce(F.col("_dist2"), F.lit(0))).alias("dist"),
            )
        )
        newly = step.where(F.col("depth").isNotNull()).select("empno", "depth", "top_empno")
        if newly.isEmpty():
            break
        known = known.unionByName(newly)
        todo = step.where(F.col("depth").isNull()).select("empno", "ptr", "dist")
    return lk.join(known, "empno", "left").select(
        "empno", "mgr", F.col("depth").cast("int").alias("depth"), F.col("top_empno").cast("int").alias("top_empno")
    )


def _cycles(lk: DataFrame, depths: DataFrame) -> DataFrame:
    """(empno, cycle_id, on_cycle) for every employee without a top.

    Such employees are on a cycle or lead into one, so each has a pointer
    inside the set.  Doubling the pointers makes the set of targets shrink
    strictly while it still holds a tail employee (the target farthest from
    its cycle cannot be reached again) and stay fixed once it is exactly the
    cycle members; at that point every pointer lands on the employee's cycle.
    The cycle id, the smallest empno on the cycle, is spread by min-doubling.
    """
    loose = depths.where(F.col("depth").isNull()).select("empno")
    state = _cut(lk.join(loose, "empno").select("empno", F.col("parent").alias("ptr")))
    size = state.select("ptr").distinct().count()
    while True:
        hop = state.select(F.col("empno").alias("ptr"), F.col("ptr").alias("_p2"))
        nxt = _cut(state.join(hop, "ptr").select("empno", F.col("_p2").alias("ptr")))
        new_size = nxt.select("ptr").distinct().count()
        state = nxt
        if new_size == size:
            break
        size = new_size
    members = state.select(F.col("ptr").alias("empno")).distinct()
    ring = _cut(
        members.join(lk, "empno").select("empno", F.col("parent").alias("ptr"), F.col("empno").alias("cycle_id"))
    )
    while True:
        hop = ring.select(F.col("empno").alias("ptr"), F.col("ptr").alias("_p2"), F.col("cycle_id").alias("_c2"))
        nxt = _cut(
            ring.join(hop, "ptr").select(
                "empno", F.col("_p2").alias("ptr"), F.least("cycle_id", "_c2").alias("cycle_id")
            )
        )
        changed = nxt.join(ring.select("empno", F.col("cycle_id").alias("_old")), "empno").where(
            F.col("cycle_id") != F.col("_old")
        )
        ring = nxt
        if changed.isEmpty():
            break
    ids = ring.select(F.col("empno").alias("ptr"), "cycle_id")
    on_cycle = members.select("empno", F.lit(True).alias("on_cycle"))
    return (
        state.join(ids, "ptr")
        .join(on_cycle, "empno", "left")
        .select("empno", "cycle_id", F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"))
    )


def reports(employees: DataFrame) -> DataFrame:
    """Per employee with another one as direct report: n_direct and n_total (direct and indirect).

    Nobody is their own report, neither through a link to themselves nor around a cycle.

    Off cycles the links form a forest once cycle links are cut.  There
    ``f_j(v)``, the reports of ``v`` at distance 1..2^j, follows
    ``f_{j+1}(v) = f_j(v) + sum f_j(w)`` over the ``w`` whose ancestor at
    distance ``2^j`` is ``v`` -- one group-by and one pointer-doubling join
    per round.  An employee on a cycle is reached by every other employee of
    its component (its cycle and everything leading into it).
    """
    lk = _cut(links(employees))
    direct = lk.where(F.col("parent") != F.col("empno")).groupBy(F.col("parent").alias("empno")).agg(
        F.count(F.lit(1)).alias("n_direct")
    )
    cycles = _cut(_cycles(lk, _depths(lk)))
    on_cycle = cycles.where("on_cycle").select("empno", F.lit(True).alias("_on_cycle"))
    forest = _cut(
        lk.join(on_cycle, "empno", "left").select(
            "empno", F.when(F.col("_on_cycle").isNull(), F.col("parent")).alias("anc")
        )
    )
    # f_0: direct reports within the forest.
    f = _cut(
        forest.select("empno")
        .join(
            forest.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("empno")).agg(
                F.count(F.lit(1)).alias("_c")
            ),
            "empno",
            "left",
        )
        .select("empno", F.coalesce("_c", F.lit(0)).cast("bigint").alias("f"))
    )
    state = forest
    while state.where(F.col("anc").isNotNull()).limit(1).count():
        gained = state.where(F.col("anc").isNotNull()).join(f, "empno").groupBy(
            F.col("anc").alias("empno")
        ).agg(F.sum("f").alias("_g"))
        f = _cut(
            f.join(gained, "empno", "left").select(
                "empno", (F.col("f") + F.coalesce("_g", F.lit(0))).cast("bigint").alias("f")
            )
        )
        hop = state.select(F.col("empno").alias("anc"), F.col("anc").alias("_a2"))
        state = _cut(state.join(hop, "anc", "left").select("empno", F.col("_a2").alias("anc")))
    # Component of each cycle: cycle members plus every employee whose chain ends on that cycle.
    comp_size = cycles.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("_size"))
    cycle_total = (
        cycles.where("on_cycle").join(comp_size, "cycle_id").select("empno", (F.col("_size") - 1).alias("_ct"))
    )
    total = f.join(cycle_total, "empno", "left").select(
        "empno", F.coalesce("_ct", "f").cast("bigint").alias("n_total")
    )
    return direct.join(total, "empno").select(
        F.col("empno").cast("int").alias("empno"), "n_direct", "n_total"
    )
