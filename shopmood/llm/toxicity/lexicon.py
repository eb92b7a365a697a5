"""Tokenize text, map tokens to grammar symbols, and learn insult terms from labelled examples."""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from shopmood.llm.ragged import Ragged, list_lengths, split_words
from shopmood.llm.tasks import Batches, apply_arrow_udf, map_arrow_batches
from shopmood.llm.toxicity.grammar import Symbol
from shopmood.sources.storage import Materializer, create_small_df

# English, German, French and Spanish words, plus punctuation, that map to a fixed grammar symbol.
SEED_WORDS = {
    Symbol.INSULT: """asshole bastard bitch dumbass idiot idiots imbecile moron morons scumbag stupid
        arschloch dummkopf trottel vollidiot abruti connard crétin imbécile estúpido gilipollas idiota imbécil""",
    Symbol.HARM: """beat burn hurt kill murder punch shoot stab strangle erschießen töten umbringen verprügeln
        égorger frapper tabasser tuer apuñalar golpear matar matarte""",
    Symbol.SPEAKER: "i i'm we we're ich wir",
    Symbol.INTENT: "going gonna shall wanna want will werden",
    Symbol.RESOLVE: "go i'll should we'll werde allons vais vamos voy",
    Symbol.INTENSIFIER: "absolute complete damn fucking such total utter verdammter espèce putain maldito pedazo",
    Symbol.FILLER: "am are just really to",
    Symbol.ARTICLE: "a an",
    Symbol.LINK: "and or then und et y",
    Symbol.TARGET: "her him you yourself yourselves",
    Symbol.EARLY_TARGET: "dich euch te vous",
    Symbol.OWNER: "your",
    Symbol.PERSON: "them you're dir du toi tu eres tú usted ustedes",
    Symbol.KIN: "brother children daughter family father husband kids mother parents sister wife",
    Symbol.NEGATION: """aren't doesn't don't isn't never no nobody not wasn't won't wouldn't kein keine nicht nie
        niemals jamais pas jamás nunca""",
    Symbol.REPORT: """called calling claimed quoted reported said says shouted told wrote nannte sagte schrieb
        déclaré dit traité dijo escribió llamó""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", ; : — although but however aber sondern mais pero",
    Symbol.STOP: ". ! ? …",
}

# A learned term is a word, or a stem of one of these lengths followed by "*".
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum toxic fraction of a term's documents, and the pseudocount of non-toxic documents used to smooth it.
MIN_PURITY, DOUBT = 0.6, 2

# A document gives a stem one vote per distinct word, capped at MOST_VOTES. A term needs a gain of at least MIN_VOTES.
# Votes are discounted by a factor of UNEXPLAINED_SHARE for each higher-ranked term selected from the same document.
MOST_VOTES = 3
MIN_VOTES = 1.5
UNEXPLAINED_SHARE = 0.6

# Batch size limits for collecting candidates to the driver. They affect the number of fetches, not the result.
TERMS_PER_FETCH = 20_000
VOTES_PER_FETCH = 1_000_000

_SEED_WORD_SYMBOLS = {
    word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
}
_PUNCTUATION_PATTERN = r"([^\pL\pN\pM']|^'|'$)"
_VOTES_SCHEMA = "term string, votes array<struct<family:long,given:double>>"


@dataclass(frozen=True)
class Lexicon:
    """Seed words plus learned insult terms, each weighted between 0 and 1."""

    learned: Mapping[str, float] = field(default_factory=dict)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the grammar symbol and weight of each word."""
        term_weights = np.array([*self.learned.values(), 0.0])
        weights = term_weights[_find_term_indices(words, list(self.learned))].max(
            axis=0
        )
        seed_symbols = np.array([*_SEED_WORD_SYMBOLS.values(), Symbol.WORD], np.uint8)[
            _lookup_indices(words, list(_SEED_WORD_SYMBOLS))
        ]
        symbols = np.where(
            (seed_symbols == Symbol.WORD) & (weights > 0),
            np.uint8(Symbol.INSULT),
            seed_symbols,
        )
        return symbols, np.where(seed_symbols == Symbol.WORD, weights, 1.0)


def tokenize(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return per-text token ids and tokens: lowercase words and punctuation, with a period after each paragraph."""
    paragraphs = pc.replace_substring_regex(texts.cast(pa.string()), r"\n\s*\n", " . ")
    chunk_ids, chunks = split_words(pc.binary_join_element_wise(paragraphs, ".", " "))
    chunks = pc.replace_substring(pc.utf8_lower(chunks), "’", "'")
    has_punctuation = pc.invert(pc.utf8_is_alnum(chunks))
    padded = pc.replace_substring_regex(
        chunks.filter(has_punctuation), _PUNCTUATION_PATTERN, r" \1 "
    )
    chunk_token_ids, tokens = split_words(
        pc.replace_with_mask(chunks, has_punctuation, padded)
    )
    return chunk_ids.expand(chunk_token_ids), tokens


def learn_lexicon(examples: DataFrame, keep: Materializer) -> Lexicon:
    """Learn the words and stems that predict toxicity from examples (``text``, ``toxic``, ``family``, ``share``).

    Spark counts all words and uses ``keep`` to materialize the votes of every term that meets the purity threshold.
    Terms are then selected greedily by gain. Each selection downweights its documents, which excludes rare words that
    only co-occur with real insults. Examples are weighted by ``share``, so a near-duplicate cluster counts once.
    """
    word_counts = map_arrow_batches(
        examples, _count_words, "word string, toxic double, total double"
    )
    word_counts = word_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    stems = [
        when(F.length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in STEM_LENGTHS
    ]
    terms = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    ).groupBy("term")
    terms = terms.agg(
        (F.sum("toxic") / (F.sum("total") + DOUBT)).alias("purity"),
        (F.sum("toxic") >= 2 * F.max("toxic")).alias("varied"),
    )
    # Drop stems dominated by a single word: they do not generalise to other words with the same prefix.
    eligible_terms = terms.filter(
        (col("purity") >= MIN_PURITY) & (col("varied") | ~col("term").endswith("*"))
    )
    toxic_examples = examples.filter("toxic")
    votes = (
        map_arrow_batches(toxic_examples, _compute_term_votes, _VOTES_SCHEMA)
        .join(eligible_terms, "term")
        .select("term", "purity", inline("votes"))
    )
    votes = (
        votes.groupBy("term", "purity", "family")
        .agg(F.sum("given").alias("given"))
        .groupBy("term", "purity")
    )
    candidates = votes.agg(
        sort_array(collect_list(struct("family", "given"))).alias("votes")
    )
    cluster_ids = np.unique(
        toxic_examples.select("family").toArrow()["family"].to_numpy()
    )
    return Lexicon(
        _select_terms(keep(candidates.filter(size("votes") > 1)), cluster_ids)
    )


class _CandidateTerm(NamedTuple):
    term: str
    purity: float
    voters: np.ndarray
    given: np.ndarray


class _TermSelection:
    """Greedy selection state: selected terms with their purity, and a weight per cluster in the sorted ``families``."""

    def __init__(self, families: np.ndarray):
        self.chosen: dict[str, float] = {}
        self._chosen_stems: set[str] = set()
        self._families = families
        self._say = np.ones(len(families))

    def gains(self, votes: pa.Array, terms: pa.Array, purities: pa.Array) -> pa.Array:
        return pa.array(
            map(self._gain, self._candidates(votes, terms, purities)), pa.float64()
        )

    def take_up(self, top_candidates: pa.Table, cutoff_rank: tuple | None) -> None:
        """Select the best candidate, then continue while candidates outrank the best unfetched one, ``cutoff_rank``."""
        candidates = {
            entry.term: entry
            for batch in top_candidates.to_batches()
            for entry in self._candidates(*batch.columns)
        }
        heap = sorted(
            _rank(self._gain(entry), entry.purity, entry.term)
            for entry in candidates.values()
        )
        self._choose(candidates[heapq.heappop(heap)[-1]])
        # Lazy greedy: gains never increase, so a term whose recomputed gain still beats the heap and cutoff is best.
        while heap and (cutoff_rank is None or heap[0] < cutoff_rank):
            cached_rank = heapq.heappop(heap)
            candidate = candidates[cached_rank[-1]]
            if (gain := self._gain(candidate)) < MIN_VOTES:
                continue
            if (
                current_rank := _rank(gain, candidate.purity, candidate.term)
            ) > cached_rank:
                heapq.heappush(heap, current_rank)
            else:
                self._choose(candidate)

    def _candidates(
        self, votes: pa.Array, terms: pa.Array, purities: pa.Array
    ) -> Iterator[_CandidateTerm]:
        cluster_ids, counts = (
            column.to_numpy() for column in votes.flatten().flatten()
        )
        cluster_indices = Ragged.from_lengths(
            np.searchsorted(self._families, cluster_ids), list_lengths(votes)
        )
        vote_weights = Ragged(counts, cluster_indices.offsets)
        for row, (term, purity) in enumerate(
            zip(terms.to_pylist(), purities.to_pylist(), strict=True)
        ):
            yield _CandidateTerm(term, purity, cluster_indices[row], vote_weights[row])

    def _gain(self, candidate: _CandidateTerm) -> float:
        """Return the marginal gain, or 0 if the term is selected, is a selected term's stem, or has a selected stem."""
        term, purity, cluster_indices, vote_weights = candidate
        if term in self._chosen_stems or any(
            variant in self.chosen for variant in (term, *_stems(term))
        ):
            return 0.0
        return purity * float((vote_weights * self._say[cluster_indices]).sum())

    def _choose(self, candidate: _CandidateTerm) -> None:
        self.chosen[candidate.term] = candidate.purity
        self._chosen_stems.update(_stems(candidate.term))
        self._say[candidate.voters] *= UNEXPLAINED_SHARE**candidate.given


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        row_indices, token_ids, tokens = _distinct_tokens_per_row(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
        sample_weights = batch["share"].to_numpy()[row_indices]
        toxic, total = (
            np.bincount(token_ids, weights, len(tokens))
            for weights in (sample_weights * is_toxic, sample_weights)
        )
        is_non_seed_word = (
            _lookup_indices(tokens, list(_SEED_WORD_SYMBOLS)) < 0
        ) & pc.utf8_is_alnum(tokens).to_numpy(zero_copy_only=False)
        yield pa.record_batch({"word": tokens, "toxic": toxic, "total": total}).filter(
            is_non_seed_word
        )


def _compute_term_votes(batches: Batches) -> Batches:
    for batch in batches:
        row_indices, token_ids, tokens = _distinct_tokens_per_row(batch["text"])
        for terms in (
            tokens,
            *(_stem_terms(tokens, length) for length in STEM_LENGTHS),
        ):
            encoded = terms.dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[token_ids]
            )
            pairs, counts = np.unique(
                (term_ids * len(batch) + row_indices)[term_ids >= 0], return_counts=True
            )
            pair_term_ids, pair_rows = np.divmod(pairs, len(batch))
            vote_weights = (
                np.minimum(counts, MOST_VOTES) * batch["share"].to_numpy()[pair_rows]
            )
            votes = pa.record_batch(
                {"family": batch["family"].take(pair_rows), "given": vote_weights}
            )
            lengths = np.bincount(pair_term_ids, minlength=len(encoded.dictionary))
            votes_by_term = Ragged.from_lengths(votes.to_struct_array(), lengths)
            yield pa.record_batch(
                {"term": encoded.dictionary, "votes": votes_by_term.to_lists()}
            )


def _select_terms(candidates: DataFrame, families: np.ndarray) -> dict[str, float]:
    """Repeatedly rank candidates by current gain in Spark and select from the top, until none reaches `MIN_VOTES`."""
    selection = _TermSelection(families)
    columns = [col(name) for name in ("votes", "term", "purity")]
    while True:
        gain = apply_arrow_udf(selection.gains, "double", *columns)
        ranked = candidates.select(
            gain.alias("gain"), "purity", "term", size("votes").alias("size")
        )
        ranked = ranked.filter(col("gain") >= MIN_VOTES)
        ranked = ranked.orderBy(
            desc("gain"), desc("purity"), F.length("term").desc(), "term"
        )
        top_rows = ranked.limit(TERMS_PER_FETCH + 1).collect()
        if not top_rows:
            return selection.chosen
        cumulative_sizes = np.cumsum([row.size for row in top_rows[:TERMS_PER_FETCH]])
        fetch_count = max(
            np.searchsorted(cumulative_sizes, VOTES_PER_FETCH, "right"), 1
        )
        terms_to_fetch = create_small_df(
            candidates.sparkSession,
            [(row.term,) for row in top_rows[:fetch_count]],
            "term string",
        )
        cutoff_rank = next(
            (_rank(row.gain, row.purity, row.term) for row in top_rows[fetch_count:]),
            None,
        )
        selection.take_up(
            candidates.join(broadcast(terms_to_fetch), "term")
            .select(*columns)
            .toArrow(),
            cutoff_rank,
        )
        if cutoff_rank is None:
            return selection.chosen


def _rank(gain: float, purity: float, term: str) -> tuple[float, float, int, str]:
    return -gain, -purity, -len(term), term


def _stems(term: str) -> list[str]:
    word = term.removesuffix("*")
    return [f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)]


def _stem_terms(words: pa.Array, length: int) -> pa.Array:
    """Return each word's stem of the given length, or null if the word is shorter."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _distinct_tokens_per_row(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    token_ids, tokens = tokenize(texts)
    pairs = np.sort(token_ids.owners() * len(tokens) + token_ids.values)
    return *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(tokens)), tokens


def _find_term_indices(words: pa.Array, terms: list[str]) -> np.ndarray:
    """Return indices into ``terms``, or -1 for no match: one row for whole words, then one per stem length."""
    indices = [_lookup_indices(words, terms)]
    for length in STEM_LENGTHS:
        stems = [term[:-1] if term[length:] == "*" else None for term in terms]
        indices.append(
            _lookup_indices(pc.utf8_slice_codeunits(words, 0, length), stems)
        )
    return np.stack(indices)


def _lookup_indices(words: pa.Array, vocabulary: list[str | None]) -> np.ndarray:
    return pc.index_in(words, pa.array(vocabulary, words.type)).fill_null(-1).to_numpy()
