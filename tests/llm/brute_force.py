"""Brute-force reference implementations of the operators, for corpora that fit in memory."""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, groupby, islice


def shingle_set(text, width=5):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_similar_pairs(documents, width=5, percent=75):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in documents.items()}
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def near_duplicate_groups(documents, width=5, percent=75):
    groups = {doc_id: {doc_id} for doc_id in documents}
    for a, b in find_similar_pairs(documents, width, percent):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_set(text, width)), min(groups[doc_id]))
        for doc_id, text in documents.items()
    }


def collapsed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text)


def find_exact_duplicates(documents, normalize=collapsed):
    groups = defaultdict(list)
    for doc_id, text in documents.items():
        groups[normalize(text)].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def repeated_spans(documents, window=200):
    encoded = {doc_id: text.encode() for doc_id, text in documents.items()}
    counts = Counter(
        text[i : i + window]
        for text in encoded.values()
        for i in range(len(text) - window + 1)
    )
    spans = []
    for doc_id, text in encoded.items():
        covered = [False] * len(text)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                covered[start : start + window] = [True] * window
        for is_covered, run in groupby(range(len(text)), covered.__getitem__):
            offsets = list(run)
            spans += [(doc_id, offsets[0], offsets[-1] + 1)] * is_covered
    return sorted(spans)


def remove_spans(text, spans):
    data = bytearray(text.encode())
    for start, end in sorted(spans, reverse=True):
        del data[start:end]
    return bytes(data)


def inner_product(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += x * y
    return total


def nearest_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            vec_id: v
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(query)
        }
        top_k = sorted(
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in candidates.items()
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def bm25_ranking(documents, queries, k=50, k1=20, b=50):
    counts = {
        doc_id: Counter(terms(text))
        for doc_id, text in documents.items()
        if terms(text)
    }
    lengths = {doc_id: tf.total() for doc_id, tf in counts.items()}
    doc_freq = Counter(term for tf in counts.values() for term in tf)
    n_terms, results = sum(lengths.values()), []
    for query_id, text in queries.items():
        idf = {
            t: math.floor(
                1000 * math.log((2 * len(counts) + 2) / (2 * doc_freq[t] + 1))
            )
            for t in terms(text)
        }
        scores = []
        for doc_id, tf in counts.items():
            norm = 100 - b + b * lengths[doc_id] * len(counts) // n_terms
            matched = idf.keys() & tf.keys()
            scores.append(
                (
                    -sum(
                        idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                        for t in matched
                    ),
                    doc_id,
                )
            )
        results += [
            (query_id, rank, doc, -score)
            for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)
            if score
        ]
    return sorted(results)


def feature_buckets(text, max_words=3, n_buckets=10_000):
    words = terms(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return Counter(zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams)


def importance_ranks(documents, target_texts, percent=5, min_words=20, seed=42):
    features = {doc_id: feature_buckets(text) for doc_id, text in documents.items()}
    source, target, scores = Counter(), Counter(), {}
    for total, histograms in (
        (source, features.values()),
        (target, map(feature_buckets, target_texts)),
    ):
        for histogram in histograms:
            total.update(histogram)
    source_total = source.total() + 10_000
    target_total = target.total() + 10_000
    ratios = [
        (target[i] + 1) * source_total / ((source[i] + 1) * target_total)
        for i in range(10_000)
    ]
    for doc_id, buckets in features.items():
        weight = sum(
            count * math.floor(1000 * math.log(ratios[i]))
            for i, count in buckets.items()
        )
        uniform = (
            int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        scores[doc_id] = (
            buckets.total(),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )
    eligible = sorted(
        (-scores[doc][2], doc)
        for doc, text in documents.items()
        if len(terms(text)) >= min_words
    )
    ranks = {
        doc: rank
        for rank, (_, doc) in enumerate(eligible[: len(eligible) * percent // 100], 1)
    }
    return {doc_id: (*values, ranks.get(doc_id)) for doc_id, values in scores.items()}


def match_url_rule(url, rules):
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    address = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, rest = address.partition("/")
    host, path = lower_ascii(host), slash + rest
    matches = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    _, verdict, name = max(matches, default=(0, None, None))
    return host, path, name, verdict


class CharacterModel:
    def __init__(self, texts, order=4, min_count=2):
        self._order = order
        self._min_count = min_count
        self._followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._events(text):
                for start in range(order + 1):
                    self._followers[context[start:]][symbol] += 1

    def _events(self, text):
        symbols = ("start",) * self._order + (*text.encode(), "end")
        return [
            (symbols[i : i + self._order], symbols[i + self._order])
            for i in range(len(symbols) - self._order)
        ]

    def _probability(self, context, symbol):
        backoff = self._probability(context[1:], symbol) if context else 1 / 256
        counts = self._followers[context]
        if counts.total() < self._min_count:
            return backoff
        return (counts[symbol] + len(counts) * backoff) / (counts.total() + len(counts))

    def mean_log_likelihood(self, text):
        events = Counter(self._events(text))
        return (
            sum(n * math.log(self._probability(*event)) for event, n in events.items())
            / events.total()
        )


def is_held_out(url):
    return zlib.crc32(sha256(lower_ascii(url).encode()).digest()[:16]) % 5 == 0


def url_scores(urls, rules):
    def train_set(verdict):
        return {
            lower_ascii(url)
            for url in urls
            if match_url_rule(url, rules)[3] == verdict and not is_held_out(url)
        }

    block_lm = CharacterModel(train_set("block"))
    allow_lm = CharacterModel(train_set("allow") - train_set("block"))
    texts = {url: lower_ascii(url) for url in urls}
    return {
        url: block_lm.mean_log_likelihood(text) - allow_lm.mean_log_likelihood(text)
        for url, text in texts.items()
    }


def patience_matches(a, b):
    """Run a recursive patience diff on two lists of ``(position, line)`` and return the matched position pairs."""
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x[1] != y[1]),
        min(len(a), len(b)),
    )
    if prefix_len:
        return [(a[n][0], b[n][0]) for n in range(prefix_len)] + patience_matches(
            a[prefix_len:], b[prefix_len:]
        )
    suffix = []
    while a and b and a[-1][1] == b[-1][1]:
        suffix, a, b = [(a[-1][0], b[-1][0]), *suffix], a[:-1], b[:-1]
    common = {line for _, line in a} & {line for _, line in b}
    positions = [
        [[n for n, (_, text) in enumerate(side) if text == line] for side in (a, b)]
        for line in common
    ]
    unique = [sides for sides in positions if len(sides[0]) == len(sides[1]) == 1]
    chains = [[]]
    for i, j in sorted(
        pair for sides in unique or positions for pair in zip(*sides, strict=False)
    ):
        chains.insert(
            0,
            [
                *max(
                    (chain for chain in chains if not chain or chain[-1][1] < j),
                    key=len,
                ),
                (i, j),
            ],
        )
    matches, start_a, start_b = [], 0, 0
    for i, j in max(chains, key=len):
        matches += [*patience_matches(a[start_a:i], b[start_b:j]), (a[i][0], b[j][0])]
        start_a, start_b = i + 1, j + 1
    return (
        matches
        + (patience_matches(a[start_a:], b[start_b:]) if matches else [])
        + suffix
    )


def line_seeds(lines, min_bytes):
    """Yield the ``(start, end)`` line ranges used as match seeds.

    Seeds are lines of at least ``min_bytes``, adjacent pairs of such lines, and the shortest spans of at
    least ``min_bytes`` that start or end at a shorter line.
    """
    for pos, line in enumerate(lines):
        forward = ((pos, end) for end in range(pos + 1, len(lines) + 1))
        backward = ((start, pos + 1) for start in range(pos, -1, -1))
        for spans in (forward, backward):
            yield from islice(
                (
                    span
                    for span in spans
                    if sum(map(len, lines[slice(*span)])) >= min_bytes
                ),
                1,
            )
        if pos and min(len(lines[pos - 1]), len(line)) >= min_bytes:
            yield pos - 1, pos + 1


def without_repeated_lines(documents, min_bytes=50, rare_documents=20):
    raw_lines = {
        doc_id: re.findall(rb"[^\n]*\n|[^\n]+", text.encode())
        for doc_id, text in sorted(documents.items())
    }
    lines = {
        doc_id: [line.strip() for line in doc if line.strip()]
        for doc_id, doc in raw_lines.items()
    }
    doc_freq = Counter(line for doc in lines.values() for line in set(doc))
    postings = defaultdict(set)
    deduped = {}
    for doc_id, doc in lines.items():
        candidate_ids, dup_spans = set(), []
        for start, end in line_seeds(doc, min_bytes):
            earlier_ids = postings[tuple(doc[start:end])] - {doc_id}
            postings[tuple(doc[start:end])].add(doc_id)
            if min(map(doc_freq.get, doc[start:end])) <= rare_documents:
                candidate_ids |= earlier_ids
            elif earlier_ids:
                dup_spans.append((start, end))
        for other in map(lines.get, candidate_ids):
            common, starts = set(other) & set(doc), {}
            for i, j in patience_matches(
                *(
                    [x for x in enumerate(side) if x[1] in common]
                    for side in (other, doc)
                )
            ):
                starts[i + 1, j + 1] = starts.pop((i, j), j)
            dup_spans += [
                (start, end)
                for (_, end), start in starts.items()
                if sum(map(len, doc[start:end])) >= min_bytes
            ]
        positions = [pos for pos, line in enumerate(raw_lines[doc_id]) if line.strip()]
        removed = {
            pos
            for start, end in dup_spans
            for pos in range(positions[start], positions[end - 1] + 1)
        }
        deduped[doc_id] = b"".join(
            line for pos, line in enumerate(raw_lines[doc_id]) if pos not in removed
        ).decode()
    return deduped


def identify_language(models, text):
    """Return ``(language, family, score)`` from the two-stage classifier, given the rows of its model table."""
    if not any(character.isalpha() for character in text or ""):
        return "und", None, 0
    data = f" {text.lower()}   ".encode()
    grams = [
        int.from_bytes(data[start : start + n], "little")
        for start in range(len(data) - 3)
        for n in (1, 2, 3, 4)
    ]
    counts = Counter(gram * 0x9E3779B1 % 2**32 >> 19 for gram in grams)

    def score(model):
        weights = memoryview(model["weights"]).cast("f")
        return weights[-1] + sum(
            weights[bucket] * math.sqrt(n / len(grams)) for bucket, n in counts.items()
        )

    best, second, *_ = sorted(
        (-score(row), row["family"], row["language"])
        for row in models
        if row["rival"] is None
    )
    margins = defaultdict(list)
    for pairwise_model in (
        row for row in models if row["family"] == best[1] and row["rival"]
    ):
        margins[pairwise_model["language"]].append(score(pairwise_model))
        margins[pairwise_model["rival"]].append(-score(pairwise_model))
    rank_keys = [
        (-sum(margin > 0 for margin in vals), -min(vals), language)
        for language, vals in margins.items()
    ]
    _, neg_min_margin, language = min(rank_keys, default=(0, -math.inf, best[2]))
    return (
        language,
        best[1],
        math.tanh(max(min(second[0] - best[0], -2 * neg_min_margin), 0)),
    )
