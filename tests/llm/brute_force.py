"""Brute-force reference implementations of the corpus operators. They share no code with the library."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from unicodedata import category

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def count_unigram_tokens(
    pretoken: str, scores: dict[str, float], unknown_score: float
) -> int:
    """Return the token count of the Viterbi segmentation, breaking ties by fewest tokens."""
    best = [(0.0, 0)]
    for end, character in enumerate(pretoken, 1):
        pieces = (
            (start, scores.get(pretoken[start:end]))
            for start in range(max(end - 32, 0), end)
        )
        candidates = [
            (best[start][0] - score, best[start][1] + 1)
            for start, score in pieces
            if score is not None
        ]
        if character not in scores:
            candidates.append(
                (best[-1][0] - unknown_score, best[-1][1] + len(character.encode()))
            )
        best.append(min(candidates))
    return best[-1][1]


def maximal_conversations(turns) -> list[tuple]:
    """Return ``(conv_id, n_copies, ChatML text)`` for each distinct conversation that is not a prefix of another."""
    turns_by_conv = defaultdict(set)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            role, text = role or "unknown", text or ""
            turns_by_conv[conv_id].add(
                (
                    math.inf if turn is None else turn,
                    role,
                    hash_words([f"{len(role)}:{role}:{text}"]),
                    text,
                )
            )
    ids_by_messages = defaultdict(list)
    for conv_id, conv_turns in turns_by_conv.items():
        ids_by_messages[tuple(turn[1::2] for turn in sorted(conv_turns))].append(
            conv_id
        )
    return [
        (
            min(conv_ids),
            len(conv_ids),
            "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
            ),
        )
        for messages, conv_ids in ids_by_messages.items()
        if not any(
            other != messages and other[: len(messages)] == messages
            for other in ids_by_messages
        )
    ]


def first_fit(sizes, capacity: int) -> tuple[list[int], list[int]]:
    bin_loads = [0] * len(sizes)
    bins = []
    offsets = []
    for size in sizes:
        bins.append(
            next(
                bin_id
                for bin_id, load in enumerate(bin_loads)
                if load + size <= capacity
            )
        )
        offsets.append(bin_loads[bins[-1]])
        bin_loads[bins[-1]] += size
    return bins, offsets


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[i : i + shingle_size]), 42):064b}"
        for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_components(fingerprints, radius: int) -> dict[int, int]:
    pairs = combinations(set(fingerprints), 2)
    return lowest_reachable(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def simhash_components(documents) -> list[tuple]:
    """Cluster near-duplicates by SimHash and return ``(doc_id, hex fingerprint, component_id)`` rows."""
    rows = [(doc_id, simhash(text)) for doc_id, text, *_ in documents]
    roots = hamming_components([fingerprint for _, fingerprint in rows], 4)
    ids_by_root = defaultdict(set)
    for doc_id, fingerprint in rows:
        ids_by_root[roots[fingerprint]] |= {doc_id} - {None}
    return [
        (doc_id, f"{bits:016x}", min(ids_by_root[roots[bits]], default=None))
        for doc_id, bits in rows
    ]


def count_ngrams(texts) -> Counter:
    counts = Counter()
    for text in texts:
        for word in "".join(
            c if c.isalpha() else " " for c in (text or "").lower()
        ).split():
            counts.update(word)
            counts.update(
                f" {word} "[start : start + n]
                for n in (2, 3)
                for start in range(len(word) + 3 - n)
            )
    return counts


def rank_ngrams(texts, size: int) -> dict[str, int]:
    counts = count_ngrams(texts)
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def detect_language(
    text: str | None, profiles: dict[str, dict], size: int
) -> tuple[str, float]:
    doc_profile = rank_ngrams([text], size)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else size
                for ngram, rank in doc_profile.items()
            ),
            language,
        )
        for language, ranks in profiles.items()
    )
    return language, 1 - distance / (size * len(doc_profile))


def remove_duplicate_spans(documents, window_size: int) -> list[tuple]:
    """Remove spans that occur in a lower-id document and return ``(doc_id, n_words, n_removed, remaining words)``."""

    def sliding_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    docs, min_doc_id, results = (
        [(doc_id, split_words(text)) for doc_id, text, *_ in documents],
        {},
        [],
    )
    for doc_id, words in sorted(
        (doc for doc in docs if doc[0] is not None), reverse=True
    ):
        min_doc_id |= {window: doc_id for _, window in sliding_windows(words)}
    for doc_id, words in docs:
        starts = [
            start
            for start, window in sliding_windows(words)
            if doc_id is not None and min_doc_id[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    return results


def hash_words(words) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def cosine_edges(embeddings, min_cosine: float) -> set[tuple[int, int]]:
    valid_vectors = {
        vec_id: (label, vector, math.hypot(*vector))
        for vec_id, vector, label in embeddings
        if None not in (vec_id, vector, label)
        and None not in vector
        and 0 < math.hypot(*vector) < math.inf
    }
    return {
        (a, b)
        for (a, (label_a, u, norm_u)), (b, (label_b, v, norm_v)) in combinations(
            sorted(valid_vectors.items()), 2
        )
        if (label_a, len(u)) == (label_b, len(v))
        and sum(x * y for x, y in zip(u, v)) / norm_u / norm_v >= min_cosine
    }


def cosine_components(embeddings, min_cosine: float) -> list[tuple]:
    """Cluster embeddings by cosine similarity and return ``(vec_id, n_links, component_id, kept)`` rows."""
    edges = cosine_edges(embeddings, min_cosine)
    degree = Counter(node for edge in edges for node in edge)
    roots = lowest_reachable({row[0] for row in embeddings} - {None}, edges)
    return [
        (vec_id, degree[vec_id], root, vec_id == root) for vec_id, root in roots.items()
    ]


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one row per node.

    Each row is ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved bytes, digest)``, where the
    digest covers the ids of the conversations that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    leaf_counts, saved_bytes, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, node_bytes = ids_by_prefix[node], len(node[-1][1].encode()) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        saved_bytes[node] = (
            sum(saved_bytes[child] for child in children[node])
            + (len(ids) - 1) * node_bytes
        )
        digest = hashlib.sha256(
            ",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()
        ).hexdigest()
        parent = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(children[node]),
                leaf_counts[node],
                saved_bytes[node],
                digest,
            )
        )
        children[node[:-1]].add(node)
    return rows


def align_token_groups(
    texts, byte_level_path: str, sentencepiece_path: str
) -> list[list[tuple[list[int], list[int]]]]:
    """Encode each text with both tokenizers, without chunking, and group the ids at shared token boundaries."""
    a = Tokenizer.from_file(byte_level_path)
    b = SentencePieceProcessor(model_file=sentencepiece_path)
    a.encode_special_tokens = True

    def piece_bytes(token_id: int) -> bytes:
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None):
        b_ids = b.encode(text or "")
        if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
            return []
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids
        a_ends = {
            end: n
            for n, end in enumerate(
                accumulate((len(a.id_to_token(i)) for i in a_ids), initial=0)
            )
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                accumulate((len(piece_bytes(i)) for i in b_ids), initial=0)
            )
        }
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (a_ids[a_ends[x] : a_ends[y]], b_ids[b_ends[x] : b_ends[y]])
            for x, y in zip(boundaries, boundaries[1:])
        ]

    return list(map(align_text, texts))


def count_token_links(grouped_texts) -> Counter:
    return Counter(
        (a_ids[-1], b_ids[-1]) for groups in grouped_texts for a_ids, b_ids in groups
    )


def alignment_stats(grouped_texts) -> list[tuple]:
    """Return ``(n_a, n_b, n_groups, n_links, n_best, count_sum, digest of the groups)`` for each text."""
    counts = count_token_links(grouped_texts)
    max_counts = Counter()
    rows = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for groups in grouped_texts:
        links = [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        count_sum = sum(map(counts.get, links))
        rows.append(
            (
                *token_counts,
                len(groups),
                len(links),
                n_best,
                count_sum,
                serialized and hash_words([serialized]),
            )
        )
    return rows


def shingle_set(text: str | None, shingle_size: int = 5) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def jaccard_components(documents, min_jaccard: float) -> list[tuple]:
    """Cluster near-duplicates by Jaccard similarity and return ``(doc_id, component_id)`` rows."""
    shingles = [shingle_set(text) for _, text, *_ in documents]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if jaccard(shingles[i], shingles[j]) >= min_jaccard
    ]
    roots = lowest_reachable(range(len(shingles)), edges)
    ids_by_root = defaultdict(set)
    for index, (doc_id, *_) in enumerate(documents):
        ids_by_root[roots[index]] |= {doc_id} - {None}
    return [
        (doc_id, min(ids_by_root[roots[index]], default=None))
        for index, (doc_id, *_) in enumerate(documents)
    ]


def top_inner_products(embeddings, k: int) -> list[tuple]:
    """Return the top k ``(query_id, rank, vec_id, score)`` rows for each vector whose id is divisible by 100."""
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector, _ in embeddings
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        other_ids = vectors.keys() - {query_id}
        ranked = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[other])), other)
            for other in other_ids
        )
        rows += [
            (query_id, rank, other, -neg_score)
            for rank, (neg_score, other) in enumerate(ranked[:k], 1)
        ]
    return rows


def ngram_features(text: str | None, bits: int) -> dict[int, float]:
    """Hash unigrams and bigrams of words and word shapes into ``{bucket: sqrt(relative frequency)}`` features."""

    def word_shape(word: str) -> str:
        symbols = {"Lu": "A", "Ll": "a", "Lo": "a", "M": "a", "N": "0"}
        classes = (
            symbols.get(category(c)) or symbols.get(category(c)[0]) or c for c in word
        )
        return re.sub(r"([Aa0])\1+", r"\1", "".join(classes))

    words = split_words(text)
    word_hashes = [xxhash.xxh64_intdigest(word.encode()) for word in words]
    shape_hashes = [
        (~xxhash.xxh64_intdigest(word_shape(word).encode()) + (word == prev_word))
        % 2**64
        for prev_word, word in zip([None, *words], words)
    ]
    ngrams = word_hashes + shape_hashes
    for hashes in (word_hashes, shape_hashes):
        ngrams += [
            (first >> 29 ^ first) * 0x9E3779B97F4A7C15 + second
            for first, second in zip(hashes, hashes[1:])
        ]
    return {
        bucket: math.sqrt(n / len(ngrams))
        for bucket, n in Counter(ngram % 2**bits for ngram in ngrams).items()
    }


def train_ftrl_scorer(
    examples, alpha: float, beta: float, l1: float, l2: float, epochs: int
):
    """Train FTRL-Proximal on ``(features, label)`` examples in order and return a features-to-probability function."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(bucket) -> float:
        return -math.copysign(max(abs(z[bucket]) - l1, 0), z[bucket]) / (
            (beta + math.sqrt(n[bucket])) / alpha + l2
        )

    def predict_proba(features) -> float:
        return 1 / (
            1
            + math.exp(
                -weight("intercept")
                - sum(weight(b) * value for b, value in features.items())
            )
        )

    for features, label in examples * epochs:
        error = predict_proba(features) - label
        for bucket, value in (features | {"intercept": 1.0}).items():
            gradient = error * value
            z[bucket] += gradient - (
                math.sqrt(n[bucket] + gradient**2) - math.sqrt(n[bucket])
            ) / alpha * weight(bucket)
            n[bucket] += gradient**2
    return predict_proba


def spark_xxhash64(*values: bytes | int | str | None) -> int:
    """Reproduce Spark's ``xxhash64``, hashing integers as longs."""
    state = 42
    for value in values:
        if value is not None:
            data = (
                value.to_bytes(8, "little", signed=True)
                if isinstance(value, int)
                else value
            )
            state = xxhash.xxh64_intdigest(
                data.encode() if isinstance(data, str) else data, state
            )
    return state - (state >> 63 << 64)
