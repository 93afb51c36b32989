"""Sample a training mixture whose tokens follow target weights by domain, language and source.

The token budget is allocated top-down by weight. A node that cannot supply its share contributes
all it has, and the shortfall is redistributed to its siblings; only what they cannot cover goes to
the parent's siblings. Each leaf then samples documents in a seeded random order per epoch until its
budget is met. The plan records a cutoff per leaf, so texts are filtered without a shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.frames import join_lookup, unique_column_name
from tierlake.llm.token_counts import token_count
from tierlake.operators.ordering import number_rows
from tierlake.session import materialise, create_local_dataframe

LEVELS = ("domain", "lang", "source")
LEAF_TYPE = "struct<domain: string, lang: string, source: string>"
MAX_LEAVES = 200_000

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a training mixture.

    `domains` maps each domain to its sources; unlisted sources fall under `default_domain`.
    `weights` sets weights relative to siblings by level and value, such as `{"lang": {"en": 3}}`,
    and `node_weights` overrides single nodes, such as `{("web", "en"): 5}`. Weights default to 1,
    and a weight of 0 excludes a node. `token_budget` defaults to the corpus token count.
    """

    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    default_domain: str = "web"
    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    node_weights: Mapping[Path, float] = field(default_factory=dict)
    token_budget: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weight_maps = [*self.weights.values(), self.node_weights]
        if self.weights.keys() - set(LEVELS):
            raise ValueError(f"weights are by level, one of {LEVELS}")
        if any(
            weight < 0 for weight_map in weight_maps for weight in weight_map.values()
        ):
            raise ValueError("a weight cannot be negative")
        if self.max_epochs < 1 or (self.token_budget or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1, and token_budget at least 0"
            )

    def weight(self, node: Path) -> Fraction:
        level_weights = self.weights.get(LEVELS[len(node) - 1], {})
        return Fraction(
            str(self.node_weights.get(node, level_weights.get(node[-1], 1)))
        )

    def leaf(self) -> Column:
        lang, source = (F.col(name).cast("string").alias(name) for name in LEVELS[1:])
        domain_cases = [
            F.when(source.isin(*sources), name)
            for name, sources in self.domains.items()
        ]
        domain = F.coalesce(*domain_cases, F.lit(self.default_domain)).alias("domain")
        return F.struct(domain, lang, source)

    def lot(self, epoch: Column) -> Column:
        """Return a document's seeded pseudo-random sort key for `epoch`."""
        return F.xxhash64(
            F.col("doc_id").cast("long"), epoch.cast("long"), F.lit(self.seed)
        )


def _allocate_proportionally(
    budget: int, weights: dict[Path, Fraction], capacities: dict[Path, int]
) -> dict[Path, int]:
    """Split `budget` into integer shares proportional to `weights`, capped at `capacities`."""
    nodes = sorted(
        weights, key=lambda node: (capacities[node] / weights[node], repr(node))
    )
    exact_shares = []
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights.values())
    for node in nodes:
        exact_shares.append(
            min(capacities[node], remaining_budget * weights[node] / remaining_weight)
        )
        remaining_budget = remaining_budget - exact_shares[-1]
        remaining_weight = remaining_weight - weights[node]
    boundaries = [round(total) for total in accumulate(exact_shares, initial=0)]
    return {
        node: end - start for node, (start, end) in zip(nodes, pairwise(boundaries))
    }


def allocate_token_budget(
    available_tokens: Mapping[Path, int], budget: int, config: MixtureConfig
) -> dict[Path, int]:
    """Return the tokens to sample per leaf, summing to `budget` or to total capacity if lower."""
    depths = range(1, len(LEVELS) + 1)
    capacities = defaultdict(int)
    child_weights = defaultdict(dict)
    for leaf, tokens in available_tokens.items():
        if all(config.weight(leaf[:depth]) for depth in depths):
            for node in (leaf[:depth] for depth in depths):
                capacities[node] += tokens * config.max_epochs
                child_weights[node[:-1]][node] = config.weight(node)
    shares = {(): budget}
    for _ in depths:
        child_shares = [
            _allocate_proportionally(share, child_weights[node], capacities)
            for node, share in shares.items()
        ]
        shares = {
            node: share for siblings in child_shares for node, share in siblings.items()
        }
    return {leaf: shares.get(leaf, 0) for leaf in available_tokens}


def plan_mixture(docs: DataFrame, config: MixtureConfig, n_tokens: Column) -> DataFrame:
    """Compute the token `supply`, `budget`, `full_epochs` and cutoff key `last_lot` per `leaf`.

    The final partial epoch ends at the document that brings the total closest to the budget. Only
    per-leaf totals are collected to the driver, and more than `MAX_LEAVES` raises a ValueError.
    Running totals use range partitioning, so a single leaf may hold any share of the corpus.
    """
    tokens_col = F.coalesce(n_tokens, F.lit(0)).alias("tokens")
    doc_tokens = materialise(
        docs.select(config.leaf().alias("leaf"), "doc_id", tokens_col)
    )
    leaf_totals = doc_tokens.groupBy("leaf").agg(F.sum("tokens")).take(MAX_LEAVES + 1)
    if len(leaf_totals) > MAX_LEAVES:
        raise ValueError(
            f"a mixture has {MAX_LEAVES} leaves at most; merge the small sources"
        )
    available_tokens = {tuple(leaf): tokens for leaf, tokens in leaf_totals}
    total_budget = (
        sum(available_tokens.values())
        if config.token_budget is None
        else config.token_budget
    )
    rows = [
        (
            dict(zip(LEVELS, leaf)),
            available_tokens[leaf],
            budget,
            budget // max(available_tokens[leaf], 1),
        )
        for leaf, budget in allocate_token_budget(
            available_tokens, total_budget, config
        ).items()
    ]
    schema = f"leaf {LEAF_TYPE}, supply long, budget long, full_epochs int"
    budgets = create_local_dataframe(docs.sparkSession, rows, schema)

    remaining_budget = (F.col("budget") - F.col("supply") * F.col("full_epochs")).alias(
        "rest"
    )
    partial_epochs = budgets.select("leaf", "full_epochs", remaining_budget).filter(
        "rest > 0"
    )
    tokens_by_sort_key = (
        doc_tokens.join(F.broadcast(partial_epochs), "leaf")
        .groupBy("leaf", "rest", config.lot(F.col("full_epochs")).alias("lot"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    running_totals = number_rows(tokens_by_sort_key, ["leaf"], [F.col("lot")], "tokens")
    selected = running_totals.filter(
        2 * F.col("running_total") - F.col("tokens") <= 2 * F.col("rest")
    )
    cutoffs = selected.groupBy("leaf").agg(F.max("lot").alias("last_lot"))
    return materialise(budgets.join(cutoffs, "leaf", "left"))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, plan: DataFrame
) -> DataFrame:
    """Emit each row, with its `domain`, once per zero-based `epoch` in which `plan` selects it."""
    copies_col = unique_column_name(docs, "copies")

    def count_copies(leaf_plan: Column) -> dict[str, Column]:
        in_partial_epoch = F.nvl(
            config.lot(leaf_plan.full_epochs) <= leaf_plan.last_lot, F.lit(False)
        )
        return {copies_col: leaf_plan.full_epochs + in_partial_epoch.cast("int")}

    cutoffs = F.broadcast(plan.select("leaf", F.struct("full_epochs", "last_lot")))
    sampled = join_lookup(docs, config.leaf(), cutoffs, count_copies).filter(
        F.col(copies_col) > 0
    )
    sampled = sampled.withColumn("domain", config.leaf()["domain"])
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1))
    ).drop(copies_col)


def mix_sources(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Plan and sample a mixture of `docs`, which must also have `lang` and `source` columns.

    `n_tokens` defaults to the default tokenizer's count. A null language or source is treated as
    an ordinary node. Null and empty texts use no budget and are sampled by their sort key, but a
    leaf with no tokens yields no rows. Rows in a leaf with the same id, including null, share a
    sort key: all count towards the budget, and they are selected or skipped together.
    """
    n_tokens = token_count(docs) if n_tokens is None else n_tokens
    return sample_mixture(docs, config, plan_mixture(docs, config, n_tokens))
