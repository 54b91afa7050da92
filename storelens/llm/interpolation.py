"""Language-model scores by deleted interpolation of word pairs, words and a uniform share.

The probability of a word after another mixes three estimates: how often it followed that word, how often it occurs at
all, and one in the number of known words. How much each counts depends on how often the preceding word was seen: the
mixture weights are learned for each range of that frequency, by expectation-maximisation on all training tokens. For
that, texts are dealt into folds, and each fold in turn is deleted from the counts that estimate its own tokens.

Counts are never broadcast or gathered in one place. Documents are dealt into groups of a bounded size; each group asks the
owners of its words and pairs for their counts, with its own counts attached, so one exchange both sums and answers. The
counts of every token are stored, as the weights must be known before a text can be scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import textarrays
from storelens.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from storelens.llm.staging import stored

#: Text in one group of documents, which a task holds at once.
GROUP_BYTES = 8 << 20
#: Parts of the texts that are deleted in turn. All copies of a text are in one fold.
FOLDS = 10

_END = np.uint64(0x5DEECE66D1234567)


@dataclass(frozen=True)
class Mixture:
    """Weights of the pair, word and uniform estimates for each range of the preceding word's frequency."""

    weights: np.ndarray
    words: int  # distinct words in training
    tokens: int

    def probabilities(self, pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        share = self.weights[frequency_range(before)]
        return (share * estimates(pair, before, word, self.words, self.tokens)).sum(axis=1)


def frequency_range(counts: np.ndarray) -> np.ndarray:
    """0 for an unseen word, then one range for each doubling, up to 63."""
    return np.minimum(np.ceil(np.log2(counts + 1.0)).astype(np.int64), 63)


def estimates(pair: np.ndarray, before: np.ndarray, word: np.ndarray, words: int, tokens: int | np.ndarray) -> np.ndarray:
    return np.stack([pair / np.maximum(before, 1), word / np.maximum(tokens, 1), np.full(len(word), 1 / (words + 1))], axis=1)


def token_keys(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token its word key, the preceding word's key and the pair's key; and where each row's tokens begin.

    A text ends with one end token, which also precedes its first word. Word keys are even and pair keys odd.
    """
    starts, ends, bounds = textarrays.word_bounds(content, offsets)
    words = np.insert(textarrays.word_hashes(content, starts, ends), bounds[1:], _END) & ~np.uint64(1)
    before = np.concatenate((words[-1:], words[:-1]))  # every text ends with the end token
    pairs = textarrays.mix(before * np.uint64(3) + words) | np.uint64(1)
    return words, before, pairs, bounds + np.arange(len(bounds))


def _keys_of(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    batches = rows.combine_chunks().to_batches() if isinstance(rows, pa.Table) else [rows]
    for batch in batches:
        for part, content, offsets in textarrays.chunks(batch):
            yield part, *token_keys(content, offsets)


def learn_weights(
    pair: np.ndarray, before: np.ndarray, word: np.ndarray, words: int, tokens: int | np.ndarray, times: np.ndarray | None = None, rounds: int = 60,
) -> np.ndarray:
    """Expectation-maximisation of the mixture weights on deleted tokens, given their counts elsewhere.

    ``times`` says how many tokens each entry stands for, ``tokens`` how many there are elsewhere.

    Each range starts from, and is held by ten tokens' worth of, an even mixture; an unseen preceding word gives the pair
    estimate no weight.
    """
    ranges, chances = frequency_range(before), estimates(pair, before, word, words, tokens)
    times = np.ones(len(ranges)) if times is None else times
    prior = np.full((64, 3), 1 / 3)
    prior[0] = 0, 0.5, 0.5
    weights = prior.copy()
    for _ in range(rounds):
        mixed = weights[ranges] * chances
        mixed *= (times / mixed.sum(axis=1))[:, None]
        weights = 10 * prior + np.stack([np.bincount(ranges, mixed[:, k], 64) for k in range(3)], axis=1)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _kinds(pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A number for each token by which the weights can be learned: tokens with nearly the same estimates share it.

    It holds the range of the preceding word's frequency, and the pair's share and the word's count in quarters of a doubling.
    """
    share = np.where(pair > 0, np.rint(4 * np.log2(np.maximum(before, 1) / np.maximum(pair, 1))) + 1, 0)
    count = np.where(word > 0, np.rint(4 * np.log2(np.maximum(word, 1))) + 1, 0)
    return frequency_range(before) << 16 | np.minimum(share, 255).astype(np.int64) << 8 | np.minimum(count, 255).astype(np.int64)


def _counts_of(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the pair, the preceding word and the word that stand for each kind of token."""
    before = 2.0 ** (kinds >> 16) - 1
    share, count = kinds >> 8 & 255, kinds & 255
    return np.where(share > 0, before * 2.0 ** ((1 - share) / 4), 0), before, np.where(count > 0, 2.0 ** ((count - 1) / 4), 0)


def _sum_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, kinds, times in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            kinds = unpack_sorted(kinds).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kinds), fold)), pa.array(kinds), pa.array(unpack(times).view(np.int64))], ["fold", "kind", "n"])


def fit(counted: DataFrame) -> Mixture:
    """Learn the mixture from all training tokens, whose kinds ``counted`` lists for every group of documents."""
    words = counted.agg(F.sum("known_words")).first()[0] or 0
    listed = counted.where("kinds IS NOT NULL").select("fold", "kinds", "times").mapInArrow(_sum_kinds, "fold bigint, kind bigint, n bigint")
    fold, kinds, times = (column.to_numpy() for column in listed.groupBy("fold", "kind").agg(F.sum("n").alias("n")).toArrow().columns)
    in_fold = np.bincount(fold, times, FOLDS)
    tokens = int(in_fold.sum())
    return Mixture(learn_weights(*_counts_of(kinds), words, tokens - in_fold[fold], times), words, tokens)


@dataclass(frozen=True)
class _Group:
    """The distinct keys of a group of documents in ascending order, and each token's place among them."""

    parts: list[tuple[pa.RecordBatch, np.ndarray]]  # rows, and where each row's tokens begin
    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    training: np.ndarray  # whether each token counts

    def own_counts(self) -> np.ndarray:
        return sum(np.bincount(at[self.training], minlength=len(self.keys)) for at in (self.word, self.pair))


def _spare_bits(owners: int) -> np.uint64:
    """Bits that keys can do without: 48 tell those of an owner apart at any size. The last one says whether it is a pair."""
    return np.uint64(max(0, 16 - owners.bit_length()))


def _group(rows: pa.Table, owners: int) -> _Group:
    spare = _spare_bits(owners)
    parts, words, pairs, training = [], [], [], []
    for part, of_word, _, of_pair, bounds in _keys_of(rows):
        parts.append((part, bounds))
        words.append(of_word >> spare & ~np.uint64(1))
        pairs.append(of_pair >> spare | np.uint64(1))
        training.append(np.repeat(part.column("training").to_numpy(zero_copy_only=False), np.diff(bounds)))
    keys, at = np.unique(np.concatenate(words + pairs), return_inverse=True)
    at = at.astype(np.int32)
    return _Group(parts, keys, at[: len(at) // 2], at[len(at) // 2 :], np.concatenate(training))


def _ask(owners: int):
    def ask(rows: pa.Table) -> pa.Table:
        group = _group(rows, owners)
        counts = group.own_counts()
        top = group.keys << _spare_bits(owners) >> np.uint64(32)
        owner = (top * np.uint64(owners) >> np.uint64(32)).astype(np.int64)  # ascends with the keys
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        ends = np.append(cuts[1:], len(owner))
        return pa.table({
            "owner": pa.array(owner[cuts]),
            "group": pa.array(np.full(len(cuts), rows.column("group")[0].as_py())),
            "fold": pa.array(np.full(len(cuts), rows.column("fold")[0].as_py())),
            "keys": pa.array([pack_sorted(group.keys[a:b]) for a, b in zip(cuts, ends, strict=True)], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for a, b in zip(cuts, ends, strict=True)], pa.binary()),
        })

    return ask


def _answer(rows: pa.Table) -> pa.Table:
    """Sum all groups' counts of an owner's keys, and give each group the sums of the keys it named: all, and its fold's.

    One of the answers also tells how many words of the owner occur in training.
    """
    rows = rows.sort_by("fold")
    asked = [unpack_sorted(keys.as_py()) for keys in rows.column("keys")]
    ends = np.cumsum([0, *map(len, asked)])
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    del asked
    counts = np.concatenate([unpack(counts.as_py()) for counts in rows.column("counts")])
    sums = np.bincount(at, counts).astype(np.int64)
    folds, firsts = np.unique(rows.column("fold").to_numpy(), return_index=True)
    every, own = [], []
    for first, last in zip(firsts, [*firsts[1:], len(rows)], strict=True):
        among = slice(ends[first], ends[last])
        in_fold = np.bincount(at[among], counts[among], len(keys)).astype(np.int64)
        for a, b in zip(ends[first:last], ends[first + 1 : last + 1], strict=True):
            every.append(pack(sums[at[a:b]]))
            own.append(pack(in_fold[at[a:b]]))
    known_words = np.zeros(len(rows), np.int64)
    known_words[0] = np.count_nonzero((keys & np.uint64(1) == 0) & (sums > 0))
    return pa.table({"owner": rows.column("owner"), "group": rows.column("group"), "sums": pa.array(every, pa.binary()), "in_fold": pa.array(own, pa.binary()), "known_words": known_words})


def _before(of_word: np.ndarray) -> np.ndarray:
    """The preceding word's count. The end token, which is the last of every text, precedes each text's first word."""
    return np.concatenate((of_word[-1:], of_word[:-1]))


def _count(owners: int):
    def count(rows: pa.Table, answers: pa.Table) -> pa.Table:
        group, answers = _group(rows, owners), answers.sort_by("owner")
        sums, in_fold = (np.concatenate([unpack(x.as_py()) for x in answers.column(name)]).view(np.int64) for name in ("sums", "in_fold"))
        elsewhere = sums - in_fold
        of_word = elsewhere[group.word]
        kinds, times = np.unique(_kinds(elsewhere[group.pair], _before(of_word), of_word)[group.training], return_counts=True)
        words, pairs, first = [], [], 0
        for _, bounds in group.parts:
            among = slice(first, first + bounds[-1])
            words.append(pack(sums[group.word[among]]))
            pairs.append(pack(sums[group.pair[among]]))
            first = among.stop
        others = [None] * (len(group.parts) - 1)  # what the whole group has stands in its first row
        starts = np.cumsum([0, *(part.num_rows for part, _ in group.parts)]).astype(np.int32)

        def lists(arrays: list[pa.Array]) -> pa.Array:
            return pa.ListArray.from_arrays(starts, pa.concat_arrays(arrays))

        return pa.table({
            "fold": pa.array(np.full(len(words), rows.column("fold")[0].as_py())),
            "doc_id": lists([part.column("doc_id") for part, _ in group.parts]),
            "training": lists([part.column("training") for part, _ in group.parts]),
            "n_tokens": lists([pa.array(np.diff(bounds)) for _, bounds in group.parts]),
            "words": pa.array(words, pa.binary()),
            "pairs": pa.array(pairs, pa.binary()),
            "kinds": pa.array([pack_sorted(kinds.view(np.uint64)), *others], pa.binary()),
            "times": pa.array([pack(times), *others], pa.binary()),
            "known_words": pa.array([sum(answers.column("known_words").to_pylist()), *others], pa.int64()),
        })

    return count


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, training, n_tokens = (batch.column(name)[i].values for name in ("doc_id", "training", "n_tokens"))
                of_word, of_pair = (unpack(batch.column(name)[i].as_py()).view(np.int64) for name in ("words", "pairs"))
                chances = np.log10(model.probabilities(of_pair, _before(of_word), of_word))
                plain = np.log10((of_word + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
                sums = textarrays.row_sums(np.stack([of_word > 0, plain, chances], axis=1), np.cumsum([0, *n_tokens.to_numpy()]))
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.compute.invert(training), n_tokens, pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]), pa.array(sums[:, 2])],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    return score


def _deal(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add each row's fold and its group, which lies in that fold; and the number of groups."""
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
    sizes = dict(rows.groupBy("fold").agg(F.sum(F.octet_length("text"))).collect())
    groups = [sizes.get(fold, 0) // GROUP_BYTES + 1 for fold in range(FOLDS)]

    def of_fold(numbers: list[int]) -> Column:
        return F.get(F.array(*(F.lit(n).cast("bigint") for n in numbers)), F.col("fold"))

    firsts = [sum(groups[:fold]) for fold in range(FOLDS)]
    return rows.withColumn("group", of_fold(firsts) + F.pmod(F.xxhash64("doc_id", "text"), of_fold(groups))), sum(groups)


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of the rows for which ``training`` holds (NULL: doesn't).

    Returns the key as doc_id, held_out, n_tokens, n_known (tokens whose word occurs in training), train_tokens, base_score
    (log10 probability by smoothed word counts alone) and score (log10 probability by the mixture). A NULL or empty text
    is its end token. Repeated rows each count and each get a score.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    dealt, groups = _deal(rows)
    asked = dealt.groupBy("group").applyInArrow(_ask(groups), "owner bigint, group bigint, fold bigint, keys binary, counts binary")
    answers = asked.groupBy("owner").applyInArrow(_answer, "owner bigint, group bigint, sums binary, in_fold binary, known_words bigint")
    kind = dict(rows.dtypes)["doc_id"]
    counted = stored(dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _count(groups),
        f"fold bigint, doc_id array<{kind}>, training array<boolean>, n_tokens array<bigint>, words binary, pairs binary, kinds binary, times binary, known_words bigint",
    ), "token_counts")
    mixture = fit(counted)
    scored = counted.select("doc_id", "training", "n_tokens", "words", "pairs").mapInArrow(
        _score(docs.sparkSession.sparkContext.broadcast(mixture)),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(mixture.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
