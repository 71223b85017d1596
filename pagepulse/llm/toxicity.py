"""Toxicity scores from a small bidirectional recurrent network.

Each word enters as its own vector, if it is frequent in the training texts,
plus the mean vector of its letter triples, so inflected and rare words are
read too. A gated recurrent unit runs over a window of words in each direction,
attention pools the states, and a logistic unit scores the window. A text's
score is that of its highest window; windows overlap and cover all of the
text.

Only texts are labelled, not windows. Training therefore alternates between
scoring all windows of the training texts and learning from each text's
highest one (Andrews et al., "Support vector machines for multiple-instance
learning", 2002), with a random window beside it. It starts from word odds: how much more
often the training texts with one label hold a word than those with the other.
They set each text's first window and one input of each frequent word. Without
them the network learns its training texts by heart.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.words import WHITE_SPACE, hash_words, slices, word_bounds

WINDOW = 32
STRIDE = 24
INPUTS = 16
STATES = 8
TRIPLES = 1 << 14
MIN_TEXTS = 4
SAMPLE_PER_LABEL = 2000
EPOCHS = 12
# Before these epochs the highest windows are looked up anew.
LOOKUPS = {1, 2, 3, 5, 7, 9}
SLICE_BYTES = 1 << 21
HASHED_WORDS = 1 << 16
ODDS_SCALE = 0.3
THRESHOLD = 0.5

Words = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all elements of ranges given by start and size."""
    begins = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - begins, sizes)


def _sums(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of rows by key: the distinct keys and their sums."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[firsts], np.add.reduceat(values[order], firsts, axis=0)


def distinct_words(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The distinct words of some texts, each word's index among them, and where each text begins.

    A distinct word is its hash and its letter triples (all triples, sizes).
    """
    starts, ends = word_bounds(data, bounds, WHITE_SPACE)
    begins = np.searchsorted(starts, bounds)
    hashes = [np.zeros(0, dtype=np.uint64)]
    for at in range(0, len(starts), HASHED_WORDS):
        some, upto = starts[at:at + HASHED_WORDS], ends[at:at + HASHED_WORDS]
        hashes.append(hash_words(data[some[0]:upto[-1]], some - some[0], upto - some[0]))
    hashes, firsts, index = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    starts, sizes = starts[firsts], (ends - starts)[firsts]
    # Lower case; a word's edges read as zero.
    middle = data[_ragged(starts, sizes)].astype(np.uint32)
    middle = np.where((middle >= 65) & (middle <= 90), middle + 32, middle)
    last = np.cumsum(sizes) - 1
    before, after = np.zeros_like(middle), np.zeros_like(middle)
    before[1:], after[:-1] = middle[:-1], middle[1:]
    if len(last):
        before[last[:-1] + 1] = 0
        after[last] = 0
    triples = (before * np.uint32(65536) + middle * np.uint32(256) + after) * np.uint32(2654435761) >> np.uint32(18)
    return (hashes, triples.astype(np.int32), sizes), index.reshape(-1), begins


def window_starts(n: int) -> np.ndarray:
    """First words of the overlapping windows of a text; the last one ends with the text."""
    if n <= WINDOW:
        return np.zeros(1, dtype=np.int64)
    return np.append(np.arange(0, n - WINDOW, STRIDE), n - WINDOW)


class Network:
    """The weights, and how windows are scored and learned from."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.vocabulary = vocabulary  # hashes in order
        self.weights = {
            "word": draw(len(vocabulary) + 1, INPUTS, scale=0.1), "triple": draw(TRIPLES, INPUTS, scale=0.1),
            "input": draw(INPUTS, 6 * STATES, scale=0.4), "input_bias": np.zeros(6 * STATES, dtype=np.float32),
            "gates_0": draw(STATES, 2 * STATES, scale=0.3), "gates_1": draw(STATES, 2 * STATES, scale=0.3),
            "new_0": draw(STATES, STATES, scale=0.3), "new_1": draw(STATES, STATES, scale=0.3),
            "attention": draw(2 * STATES, scale=0.3), "output": draw(2 * STATES, scale=0.3),
            "output_bias": np.full(1, -1.0, dtype=np.float32),
        }
        self.weights["word"][-1] = 0  # words outside the vocabulary

    def word_vectors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Input vectors of distinct words, and their rows in the word table."""
        hashes, triples, sizes = words
        rows = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        if len(self.vocabulary):
            rows[self.vocabulary[rows] != hashes] = len(self.vocabulary)
        if not len(hashes):
            return np.zeros((0, INPUTS), dtype=np.float32), rows
        means = np.add.reduceat(self.weights["triple"][triples], np.cumsum(sizes) - sizes, axis=0)
        return self.weights["word"][rows] + means / sizes[:, None].astype(np.float32), rows

    def run(self, projected: np.ndarray, windows: np.ndarray, mask: np.ndarray | None,
            keep: list | None = None) -> np.ndarray:
        """Scores of windows before the logistic function.

        ``windows`` holds indices of words by (position, window); ``mask`` is 0
        where a short text has no word. ``keep`` receives what learning needs.
        """
        w, (steps, n) = self.weights, windows.shape
        states = np.empty((steps, n, 2 * STATES), dtype=np.float32)
        for side in (0, 1):
            own = np.ascontiguousarray(projected[:, side * 3 * STATES:(side + 1) * 3 * STATES])
            h = np.zeros((n, STATES), dtype=np.float32)
            for t in (range(steps) if side == 0 else range(steps - 1, -1, -1)):
                x = own[windows[t]]
                gates = _sigmoid(x[:, :2 * STATES] + h @ w[f"gates_{side}"])
                update, reset = gates[:, :STATES], gates[:, STATES:]
                new = np.tanh(x[:, 2 * STATES:] + (reset * h) @ w[f"new_{side}"])
                if mask is not None:
                    update = update * mask[t][:, None]
                if keep is not None:
                    keep.append((side, t, h, update, reset, new))
                h = h + update * (new - h)
                states[t, :, side * STATES:(side + 1) * STATES] = h
        weight = states @ w["attention"]
        if mask is not None:
            weight = np.where(mask > 0, weight, -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ w["output"] + w["output_bias"]

    def gradients(self, words: Words, windows: np.ndarray, mask: np.ndarray,
                  labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over windows and its gradient by weight."""
        w, keep = self.weights, []
        vectors, rows = self.word_vectors(words)
        projected = vectors @ w["input"] + w["input_bias"]
        chance = _sigmoid(self.run(projected, windows, mask, keep))
        states, weight, pooled = keep.pop()
        error = (chance - labels) / len(labels)
        out = {name: np.zeros_like(v) for name, v in w.items()}
        out["output"], out["output_bias"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["output"]
        by_weight = (states * to_pooled).sum(axis=2)
        by_weight = weight * (by_weight - (weight * by_weight).sum(axis=0))
        out["attention"] = np.einsum("tn,tns->s", by_weight, states)
        to_states = weight[:, :, None] * to_pooled + by_weight[:, :, None] * w["attention"]
        to_inputs = np.empty((*windows.shape, 6 * STATES), dtype=np.float32)
        back = np.zeros((windows.shape[1], STATES), dtype=np.float32)
        last_side = 1
        for side, t, h, update, reset, new in reversed(keep):
            if side != last_side:
                back, last_side = np.zeros_like(back), side
            back = back + to_states[t, :, side * STATES:(side + 1) * STATES]
            gates, fresh = w[f"gates_{side}"], w[f"new_{side}"]
            by_new = back * update * (1 - new * new)
            by_reset_state = by_new @ fresh.T
            # Where the mask is 0 the gate is held at 0 and passes nothing on.
            by_update = back * (new - h) * update * (1 - update)
            by_gates = np.concatenate((by_update, by_reset_state * h * reset * (1 - reset)), axis=1)
            out[f"new_{side}"] += (reset * h).T @ by_new
            out[f"gates_{side}"] += h.T @ by_gates
            to_inputs[t, :, side * 3 * STATES:(side + 1) * 3 * STATES] = np.concatenate((by_gates, by_new), axis=1)
            back = back * (1 - update) + by_reset_state * reset + by_gates @ gates.T
        used, by_word = _sums(to_inputs.reshape(-1, 6 * STATES), windows.reshape(-1))
        out["input"], out["input_bias"] = vectors[used].T @ by_word, by_word.sum(axis=0)
        by_vector = by_word @ w["input"].T
        np.add.at(out["word"], rows[used], by_vector)
        out["word"][-1] = 0
        _, triples, sizes = words
        begins = np.cumsum(sizes) - sizes
        at = _ragged(begins[used], sizes[used])
        keys, sums = _sums(np.repeat(by_vector / sizes[used][:, None], sizes[used], axis=0), triples[at])
        out["triple"][keys] = sums
        loss = -np.mean(labels * np.log(chance + 1e-9) + (1 - labels) * np.log(1 - chance + 1e-9))
        return float(loss), out

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest window score of each text, before the logistic function, and that window's first word."""
        words, index, begins = distinct_words(data, bounds)
        projected = self.word_vectors(words)[0] @ self.weights["input"] + self.weights["input_bias"]
        return self._highest(projected, index, begins)

    def _highest(self, projected: np.ndarray, index: np.ndarray,
                 begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(begins)
        best, first = np.full(len(sizes), -30.0), np.zeros(len(sizes), dtype=np.int64)
        full = np.flatnonzero(sizes >= WINDOW)
        if len(full):
            starts = [window_starts(n) for n in sizes[full]]
            counts = np.array(list(map(len, starts)))
            starts = np.concatenate(starts)
            at = starts + np.repeat(begins[full], counts)
            scores = np.concatenate([
                self.run(projected, index[at[k:k + 2048] + np.arange(WINDOW)[:, None]], None)
                for k in range(0, len(at), 2048)])
            heads = np.cumsum(counts) - counts
            best[full] = np.maximum.reduceat(scores, heads)
            highest = np.flatnonzero(scores == np.repeat(best[full].astype(np.float32), counts))
            owners = np.searchsorted(heads, highest, side="right") - 1
            first[full[owners[::-1]]] = starts[highest[::-1]]
        short = np.flatnonzero((sizes < WINDOW) & (sizes > 0))
        if len(short):
            windows, mask = padded(index, begins[short], sizes[short])
            best[short] = self.run(projected, windows, mask)
        return best, first


def padded(index: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of up to WINDOW words from given places, and a mask of the places that hold words."""
    steps = np.arange(WINDOW)[:, None]
    mask = steps < sizes
    return index[np.where(mask, at + steps, at)], mask.astype(np.float32)


def word_odds(held: np.ndarray, held_toxic: np.ndarray, n: int, n_toxic: int) -> np.ndarray:
    """Log odds of each word between toxic and other texts, from the numbers of texts that hold it."""
    return np.log((held_toxic + 1) / (n_toxic + 2)) - np.log((held - held_toxic + 1) / (n - n_toxic + 2))


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit a network to labelled texts; without texts of both labels it scores all alike."""
    random = np.random.default_rng(seed)
    parts = list(slices(pa.array([t if t.strip() else "-" for t in texts], type=pa.string())))
    data = np.concatenate([np.zeros(0, dtype=np.uint8), *(d for _, d, _ in parts)])
    bounds = np.cumsum(np.concatenate([np.zeros(1, dtype=np.int64), *(np.diff(b) for _, _, b in parts)]))
    words, index, begins = distinct_words(data, bounds)
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(texts)), sizes)
    in_text, text = np.divmod(np.unique(index * np.int64(len(texts) or 1) + owner), len(texts) or 1)
    held = np.bincount(in_text, minlength=len(words[0]))
    network = Network(words[0][held >= MIN_TEXTS], seed)
    truth = np.array(labels, dtype=np.float32)
    if len(set(labels)) < 2:
        return network
    odds = np.where(held >= MIN_TEXTS, word_odds(
        held, np.bincount(in_text, truth[text], len(held)), len(truth), truth.sum()), 0)
    network.weights["word"][:-1, 0] = ODDS_SCALE * odds[held >= MIN_TEXTS]
    # The first windows to learn from are around each text's most telling word.
    telling = np.array([np.argmax(odds[index[start:end]]) for start, end in zip(begins[:-1], begins[1:])])
    highest = np.clip(telling - WINDOW // 2, 0, np.maximum(sizes - WINDOW, 0))
    # Both labels weigh alike while learning, whatever their shares.
    groups = [np.flatnonzero(truth == y) for y in (0, 1)]
    heads = np.cumsum(words[2]) - words[2]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    step = 0
    for epoch in range(epochs):
        anywhere = (random.random(len(texts)) * np.maximum(sizes - WINDOW + 1, 1)).astype(np.int64)
        if epoch in LOOKUPS:
            projected = network.word_vectors(words)[0] @ network.weights["input"] + network.weights["input_bias"]
            highest = network._highest(projected, index, begins)[1]
        picked = [(k, anywhere[k]) for k in random.choice(groups[0], max(map(len, groups)))]
        picked += [(k, highest[k]) for k in random.choice(groups[0], max(map(len, groups)))]
        picked += [(k, highest[k]) for k in random.choice(groups[1], 2 * max(map(len, groups)))]
        picked = np.array(picked)[random.permutation(len(picked))]
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for at in range(0, len(picked), 256):
            texts_at, first = picked[at:at + 256].T
            windows, mask = padded(index, begins[texts_at] + first, np.minimum(sizes[texts_at] - first, WINDOW))
            used, local = np.unique(windows, return_inverse=True)
            own = words[0][used], words[1][_ragged(heads[used], words[2][used])], words[2][used]
            _, by = network.gradients(own, local.reshape(windows.shape), mask, truth[texts_at])
            step += 1
            for name, value in network.weights.items():
                mean, square = moments[name]
                mean += 0.1 * (by[name] - mean)
                square += 0.001 * (by[name] ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-6)
            network.weights["word"][-1] = 0
    projected = network.word_vectors(words)[0] @ network.weights["input"] + network.weights["input_bias"]
    network.weights["output_bias"] -= np.float32(_border(network._highest(projected, index, begins)[0], truth))
    return network


def _border(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that parts the labels best: the middle of the gap with the fewest texts on a wrong side."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    wrong = np.cumsum(labels[:-1]) + np.cumsum(1 - labels[::-1])[::-1][1:]
    best = np.flatnonzero(wrong == wrong.min())
    widest = best[np.argmax(scores[best + 1] - scores[best])]
    return float(scores[widest] + scores[widest + 1]) / 2


def sample_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Up to ``per_label`` whole labelled texts of each label: ``id``, ``place`` (a hash to order by), ``label``, ``text``."""
    known = (docs.select(F.col(id_col).alias("id"))
             .join(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), "id")
             .where(F.col("label").isin(0, 1)).distinct())
    # Ids first; with at most twice per_label of them, texts are looked up without a shuffle.
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label)
              for label in (0, 1)]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(picked[0].union(picked[1])), "id")
            .groupBy("id", "label").agg(F.min("text").alias("text"))
            .select("id", F.xxhash64("id").alias("place"), "label", "text"))


def fit(sample: DataFrame) -> Network:
    """Train on the rows of ``sample_labelled`` in one task, which their bound keeps small; only weights reach the driver."""

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("place", "ascending"), ("id", "ascending")])
        network = train([text or "" for text in rows["text"].to_pylist()], rows["label"].to_pylist())
        return pa.table({"network": pa.array([pickle.dumps(network)], pa.binary())})

    fitted = sample.groupBy().applyInArrow(learn, "network binary").first()
    return pickle.loads(fitted["network"]) if fitted else train([], [])


def score(text: Column, network: Network) -> Column:
    """Chance (0 to 1) that a whole text is toxic; about 0 for null and empty texts."""

    @F.arrow_udf("double")
    def highest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [network.scores(data, bounds)[0] for _, data, bounds in slices(batch, SLICE_BYTES)]
            yield pa.array(_sigmoid(np.concatenate([np.zeros(0), *scores])))

    return highest(text)


def drop_toxic(docs: DataFrame, network: Network, text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    return docs.where(score(F.col(text_col), network) < threshold)
