"""An index of the rounds in the results store, so that ingestion can skip them without scanning the store.

It holds one entry per round and source page, clustered by round, and a Bloom filter of the round keys. The filter takes
a few bytes per round and identifies new rounds without reading any entries. Possible matches are verified against the
few Parquet pages that can contain them, so a false positive costs an extra lookup but never drops a round.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapwise.domain import ROUND_KEY
from lapwise.operators import bloom
from lapwise.operators.relational import lookup_join
from lapwise.schemas import schema_of
from lapwise.sources.clustering import BY_ROUND, build_pushdown_filter
from lapwise.sources.store import Store
from lapwise.sources.workspace import materialize

_INDEX_SCHEMA = schema_of(*ROUND_KEY, "page_id", "result_id")
_FILTER_SCHEMA = StructType().add("word", "long").add("bits", "long")


class RoundIndex:
    """The round index of a results ``store``. It tracks the store's commits, regardless of which job wrote them."""

    def __init__(self, store: Store, path: str):
        self.store = store
        self._entries = Store(
            store.spark, f"{path}/entries", _INDEX_SCHEMA, cluster_by=BY_ROUND
        )
        self._filter = Store(
            store.spark, f"{path}/filter", _FILTER_SCHEMA, merge=bloom.united
        )

    def catch_up(self) -> None:
        """Index new commits, or rebuild the index if the store was replaced. Safe to retry after an interruption."""
        live_commits = self.store.live()
        states = self._store_states()
        indexed_state, previous_word_count = self._filter_state()
        if not live_commits or indexed_state == states[-1]:
            return
        indexed_count = (
            states.index(indexed_state) + 1 if indexed_state in states else 0
        )
        entries = (
            self.store.rows_of(live_commits[indexed_count:])
            .groupBy(*ROUND_KEY, "page_id")
            .max("result_id")
            .toDF(*_INDEX_SCHEMA.names)
        )
        new_entries = (
            self._entries.append if indexed_count else self._entries.replace
        )(entries, states[-1])

        word_count = bloom.required_word_count(self._entries.read().count())
        if indexed_count and word_count == previous_word_count:
            self._filter.append(
                bloom.build_bloom_filter(new_entries, ROUND_KEY, word_count),
                f"{states[-1]}-{word_count}",
            )
        else:
            self._filter.replace(
                bloom.build_bloom_filter(self._entries.read(), ROUND_KEY, word_count),
                f"{states[-1]}-{word_count}",
            )

    def entries(self) -> DataFrame:
        """Return one row per stored round key and source ``page_id`` (nullable), with the maximum ``result_id``."""
        if self._store_states()[-1:] not in ([], [self._filter_state()[0]]):
            raise RuntimeError(
                f"The index of {self.store.path} is behind its table; let it catch up first."
            )
        return self._entries.read()

    def entries_for(self, rounds: DataFrame) -> DataFrame:
        """Return the ``entries`` that match the given rounds. Keys containing a null never match."""
        entries, (_, word_count) = self.entries(), self._filter_state()
        candidates = bloom.probe_bloom_filter(
            rounds.dropna(subset=ROUND_KEY), self._filter.read(), ROUND_KEY, word_count
        )
        candidates = materialize(candidates.distinct(), "suspected-rounds")
        return lookup_join(
            entries.filter(build_pushdown_filter(BY_ROUND, candidates)),
            candidates,
            ROUND_KEY,
            "left_semi",
        )

    def _store_states(self) -> list[str]:
        """Return an identifier for the store's state after each commit of its current version."""
        live_commits = self.store.live()
        return [f"{live_commits[0].number}to{commit.number}" for commit in live_commits]

    def _filter_state(self) -> tuple[str, int]:
        """Return the last indexed store state and the word count, both from the Bloom filter as it is written last."""
        tags = [commit.tag for commit in self._filter.commits() if commit.tag]
        state, word_count = tags[-1].split("-") if tags else ("", 1)
        return state, int(word_count)
