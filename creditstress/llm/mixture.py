"""Mixing sources to target weights by budgets that flow down a tree.

Documents hang in a tree, by default of domain, language and source. A token
budget flows from the root to the leaves in proportion to the weights of the
children of each node. A child can't take more than a set number of epochs of
what lies below it; what it leaves goes to its siblings, and only what they
can't take either is left to other branches. Each leaf fills its share with
whole epochs of its documents and the start of one more, shuffled with a seed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditstress.llm.common import amount_before, cell_count, many, set_aside, stored, unit_interval

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
#: Where no weights are given, nodes weigh their tokens to this power: below 1, small ones gain.
TEMPERATURE = 0.8


def token_count(text: Column) -> Column:
    """Words of a text and one end mark; 1 for a null text."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")) + 1).cast("long")


def domain_by_length(tokens: Column) -> Column:
    """A domain for tables that have none: how long the document is."""
    return F.when(tokens <= 200, "brief").when(tokens <= 2000, "article").otherwise("long form")


def node_weight(name: Column, tokens: Column, given: Mapping[str, float] | None, temperature: float) -> Column:
    """The given weight of a node, 1 if it isn't listed; without given weights its tokens to a power."""
    if given is None:
        return F.pow(tokens, F.lit(temperature))
    if not given:
        return F.lit(1.0)
    known = F.create_map(*(F.lit(x) for name, weight in given.items() for x in (name, float(weight))))
    return F.coalesce(F.try_element_at(known, name.cast("string")), F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame, levels: tuple[str, ...], weights: Mapping[str, Mapping[str, float]], budget: int | None, max_epochs: float, temperature: float
) -> DataFrame:
    """The ``target`` in tokens of every leaf: ``leaves`` has the levels as the struct ``leaf`` and their ``tokens``."""
    nodes = leaves
    paths = [F.struct(*(F.col(f"leaf.{name}") for name in levels[:depth])) for depth in range(1, len(levels) + 1)]
    nodes = nodes.withColumn("share", F.lit(1.0))
    for depth, name in enumerate(levels):
        # Weights are those of nodes; each leaf sees the sum of its own node and of all its siblings.
        parent = paths[depth - 1] if depth else F.struct(F.lit(0))
        own = nodes.groupBy(parent.alias("parent"), paths[depth].alias("node")).agg(F.sum("tokens").alias("held"))
        weighed = own.withColumn("weight", node_weight(F.col(f"node.{name}"), F.col("held"), weights.get(name), temperature))
        siblings = Window.partitionBy("parent")
        weighed = weighed.select("node", F.col("weight"), (F.col("weight") / F.sum("weight").over(siblings)).alias("part"))
        nodes = (
            nodes.withColumn("node", paths[depth])
            .join(weighed, "node")
            .withColumn("share", F.col("share") * F.col("part"))
            .withColumnRenamed("weight", f"weight_{depth}")
            .drop("node", "part")
        )
    nodes = stored(nodes, "mixture-leaves")
    if budget is None:
        budget = nodes.agg(F.max(F.col("tokens") / F.col("share"))).first()[0] or 0
    given = nodes.withColumn("target", F.lit(float(budget)))
    for depth in range(len(levels)):
        parent = paths[depth - 1] if depth else F.struct(F.lit(0))
        own = given.groupBy(parent.alias("parent"), paths[depth].alias("node")).agg(
            (F.sum("tokens") * max_epochs).alias("most"), F.first(f"weight_{depth}").alias("weight"), F.first("target").alias("given")
        )
        filled = stored(fill_siblings(own), "mixture-level")
        given = given.drop("target").withColumn("node", paths[depth]).join(filled, "node").drop("node")
    return given.select("leaf", "tokens", "target")


def fill_siblings(nodes: DataFrame) -> DataFrame:
    """Deal what each ``parent`` is ``given`` to its nodes by ``weight``, none above its ``most``.

    In order of how soon they fill up, nodes are full as long as their weight's
    part of what is left covers what they can take. The others share the rest.
    """
    siblings = Window.partitionBy("parent")
    order = siblings.orderBy(F.col("most") / F.col("weight"), "node")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("given") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    marked = nodes.withColumn("full", F.col("most") * F.sum("weight").over(later) <= F.col("weight") * left)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(siblings), F.lit(0.0))
    open_ = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    shared = F.greatest(F.col("given") - taken, F.lit(0.0)) * F.col("weight") / open_
    return marked.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(shared)).select("node", "target")


def mixture_epochs(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget: int | None = None,
    max_epochs: float = MAX_EPOCHS,
    temperature: float = TEMPERATURE,
    levels: tuple[str, ...] = LEVELS,
    seed: int = 17,
) -> DataFrame:
    """How many times the mixture takes each document.

    ``docs`` has doc_id, text and the columns in ``levels``; a missing
    ``domain`` is told by length. ``weights`` gives weights by level and name;
    nodes of other levels weigh their tokens to the power ``temperature``.
    ``budget`` is in tokens; None takes the smallest that uses every document
    at least once. Returns doc_id, the levels, ``tokens``, ``copies`` and
    ``epochs``, 0 for documents that are left out. Null names are names of their
    own, null and empty texts hold one token, and rows that repeat a document
    are taken together as ``copies``. The names of a level below one node should
    be collections, not single pages or hosts: they are weighed in one task.
    """
    tokens = token_count(F.col("text"))
    named = [domain_by_length(tokens).alias(n) if n == "domain" and n not in docs.columns else F.col(n) for n in levels]
    counted = docs.select("doc_id", F.struct(*named).alias("leaf"), tokens.alias("tokens"))
    units = stored(counted.groupBy("doc_id", "leaf").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("copies")), "mixture-units")
    leaves = stored(units.groupBy("leaf").agg(F.sum("tokens").alias("tokens")), "mixture-sizes")
    budgets = leaf_budgets(leaves, levels, weights or {}, budget, max_epochs, temperature)
    whole = F.floor(F.col("target") / F.col("tokens") + 1e-9)
    plan = stored(budgets.select("leaf", whole.alias("whole"), (F.col("target") - whole * F.col("tokens")).alias("rest")), "mixture-plan")
    cells = cell_count(units.count())
    shuffled = units.join(plan, "leaf").withColumn("place", unit_interval(F.lit(seed), "whole", "doc_id"))
    shuffled = shuffled.withColumn("cell", F.floor(F.col("place") * cells))
    placed = amount_before(shuffled, "leaf", "cell", [F.col("place"), F.col("doc_id")], F.col("tokens"), "before")
    # The last epoch stops at the document that would take it further from its target.
    taken = F.col("before") + F.col("tokens") / 2 <= F.col("rest")
    return placed.select("doc_id", "leaf.*", "tokens", "copies", (F.col("whole") + taken.cast("long")).cast("int").alias("epochs"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, with their columns; options as for ``mixture_epochs``."""
    levels = options.get("levels", LEVELS)
    epochs = mixture_epochs(docs, **options).groupBy("doc_id", *[n for n in levels if n in docs.columns]).agg(F.max("epochs").alias("epochs"))
    keys = ["doc_id", *[n for n in levels if n in docs.columns]]
    times = stored(epochs.select(F.struct(*keys).alias("document"), "epochs").where("epochs != 1"), "mixture-epochs")
    apart = set_aside(docs, ["document", "epochs", "epoch"])
    mixed = apart.withColumn("document", F.struct(*keys)).join(many(times), "document", "left")
    repeated = mixed.withColumn("epoch", F.explode(F.array_repeat(F.lit(0), F.coalesce("epochs", F.lit(1)))))
    return repeated.select(*(F.col(a).alias(b) for a, b in zip(apart.columns, docs.columns)))
