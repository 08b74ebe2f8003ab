"""Per-conversation overlap metrics from the prefix trie: how much is new, and whether another one contains it.

Chat logs often store a new copy of a conversation after every turn. To train on each turn once, either drop the
contained conversations, or keep them all and train only on their new turns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.columns import nest_row, unnest_row
from lapwise.llm.prefix_trie import PrefixTrie, prefix_trie
from lapwise.operators.relational import broadcast_if_small, lookup_join
from lapwise.sources.workspace import materialize_step


def _compute_containment(trie: PrefixTrie) -> DataFrame:
    terminal_nodes = trie.nodes.filter("n_ends > 0").selectExpr(
        "node", "depth", "n_children", "conv_id AS first_member"
    )
    return lookup_join(trie.ends, terminal_nodes, ["node"]).selectExpr(
        "conv_id",
        "depth AS n_turns",
        "n_children > 0 OR NOT conv_id <=> first_member AS is_contained",
    )


def compute_conversation_overlaps(trie: PrefixTrie) -> DataFrame:
    """Return ``n_turns``, ``is_contained``, ``n_new_turns`` and ``new_bytes`` for each ``conv_id``.

    A conversation is contained if it is a prefix of a longer one, or an identical one has a smaller id. Its new turns
    are those after the longest prefix it shares with any smaller id, so the new turns of all conversations cover each
    trie node exactly once. Null ids sort last. An empty trie returns no rows.
    """
    new_turns = trie.nodes.filter("depth > 0").groupBy("conv_id")
    new_turns = new_turns.agg(
        F.expr("count(*) AS n_new_turns"), F.expr("sum(turn_bytes) AS new_bytes")
    )
    overlaps = lookup_join(
        _compute_containment(trie), new_turns, ["conv_id"], "left", nulls_match=True
    )
    return overlaps.fillna(0, ["n_new_turns", "new_bytes"])


def drop_contained_conversations(turns: DataFrame) -> DataFrame:
    """Drop the turns of contained conversations. One conversation remains per trie leaf, so no distinct prefix is lost.

    Nulls, ties, duplicate rows and long conversations are handled as in ``prefix_trie``. The remaining rows are
    unchanged and keep all columns. Texts are shuffled only if there are too many dropped ids to broadcast.
    """

    def find_contained_ids() -> DataFrame:
        return (
            _compute_containment(prefix_trie(turns))
            .filter("is_contained")
            .select("conv_id")
        )

    contained_ids = broadcast_if_small(
        materialize_step(find_contained_ids, "contained-conversations"), 32
    )
    nested = nest_row(turns, conv_id=F.col("conv_id").cast("long"))
    return unnest_row(
        lookup_join(nested, contained_ids, ["conv_id"], "left_anti", nulls_match=True)
    )
