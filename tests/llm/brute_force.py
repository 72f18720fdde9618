"""Plain Python reference implementations of the text operators, over ``(doc_id, text)`` rows."""

from __future__ import annotations

import math
import re
import struct
import unicodedata
import zlib
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

from plyhouse.llm import canonical


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def _remove_repeats(rows: list[tuple], window_size: int):
    min_ranks = {}
    for doc_id, tokens in sorted(rows, key=lambda row: rank(row[0])):
        for start in range(len(tokens) - window_size + 1):
            min_ranks.setdefault(tokens[start : start + window_size], rank(doc_id))
    for doc_id, tokens in rows:
        mask = bytearray(len(tokens))
        for start in range(len(tokens) - window_size + 1):
            if min_ranks[tokens[start : start + window_size]] < rank(doc_id):
                mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(tokens), sum(mask), spans, [
            token for token, is_duplicate in zip(tokens, mask) if not is_duplicate
        ]


def without_repeated_bytes(rows: list[tuple], length: int) -> list[tuple]:
    results = _remove_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], length
    )
    return [(*fields, bytes(retained_bytes)) for *fields, retained_bytes in results]


def without_repeated_words(rows: list[tuple], window: int) -> list[tuple]:
    results = _remove_repeats(
        [(doc_id, tuple(words(text))) for doc_id, text in rows], window
    )
    return [(*fields, " ".join(retained_words)) for *fields, retained_words in results]


def compute_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_url_rules(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    hashes = [
        f"{xxh64_intdigest(' '.join(tokens[i : i + shingle_words]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_by_distance(values: set[int], max_distance: int) -> set[frozenset[int]]:
    clusters, unvisited = set(), set(values)
    while unvisited:
        cluster = [unvisited.pop()]
        for value in cluster:
            neighbors = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            cluster += neighbors
        clusters.add(frozenset(cluster))
    return clusters


def find_near_duplicate_groups(
    rows: list[tuple], shingle_words: int = 3, max_distance: int = 2
) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows]
    canonical_ids = {}
    for cluster in cluster_by_distance(
        {value for _, value in fingerprints}, max_distance
    ):
        canonical_ids |= dict.fromkeys(
            cluster,
            min(
                (doc_id for doc_id, value in fingerprints if value in cluster), key=rank
            ),
        )
    return [
        (doc_id, f"{value:016x}", canonical_ids[value])
        for doc_id, value in fingerprints
    ]


def pieces(rows: list[tuple], tokenizer, max_length: int) -> list[tuple]:
    """Tokenize and chunk documents, returning ``doc_id, piece, start, length`` and a token ID checksum per chunk."""
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return chunks


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    sorted_rows = sorted(
        packed_rows, key=lambda row: (row.sequence_id, row.offset, row.length or 0)
    )
    for _, sequence_rows in groupby(sorted_rows, lambda row: row.sequence_id):
        sequence_length = 0
        for row in sequence_rows:
            assert row.offset == sequence_length
            sequence_length += row.length or 0
        assert sequence_length <= capacity
    return len({row.sequence_id for row in packed_rows})


def _terms(text: str) -> list[tuple]:
    """Tokenize the text and return each term's type, text, and start and end offsets."""

    def classify_char(pos: int) -> tuple | None:
        char = text[pos]
        category = unicodedata.category(text[pos])
        if ord(char) > 0xFFFF or (category, unicodedata.east_asian_width(char)) == (
            "Lo",
            "W",
        ):
            return "word", pos
        term_types = {"L": "word", "M": "word", "N": "NUMBER"}
        return (
            "UNIT" if category == "Sc" or char in "%°" else term_types.get(category[0])
        ), None

    runs = (
        (term_type, list(offsets))
        for (term_type, _), offsets in groupby(range(len(text)), classify_char)
        if term_type
    )
    return [
        (term_type, text[offsets[0] : offsets[-1] + 1], offsets[0], offsets[-1] + 1)
        for term_type, offsets in runs
    ]


def _parse_template_views(text: str) -> tuple[list, list]:
    """Return two lists of ``(template token, value)`` pairs, one with slot placeholders and one without."""
    lexicons = {
        "word": canonical.SENTENCE_OPENERS,
        "UNIT": canonical.UNIT_WORDS,
        "NUMBER": canonical.NUMBER_WORDS,
    }
    word_types = {
        word: term_type
        for term_type in lexicons
        for word in lexicons[term_type].split()
    }
    templated = []
    last_end = 0
    for term_type, term, start, end in (terms := _terms(text)):
        if term_type == "word":
            term_type = word_types.get(
                term.lower(), "word" if term[0] == term[0].lower() else "NAME"
            )
        if (
            term_type != "word"
            and templated
            and templated[-1][0] == term_type
            and start - last_end <= 1
        ):
            templated[-1] = term_type, f"{templated[-1][1]} {term.lower()}"
        else:
            templated.append(
                (term.lower() if term_type == "word" else term_type, term.lower())
            )
        last_end = end
    return templated, [(term.lower(), term.lower()) for _, term, *_ in terms]


def leaks(text: str | None, item: str | None) -> bool:
    """Return whether the text is contaminated by a benchmark item, checking every possible alignment."""
    text, (templated, literal) = text or "", _parse_template_views(item or "")
    if len(literal) < 5:
        lines = list(
            filter(None, (_parse_template_views(line)[1] for line in text.split("\n")))
        )
        return any(
            sum(lines[i : i + count], []) == literal
            for i in range(len(lines))
            for count in range(1, 5)
        )
    for doc_terms, item_terms in zip(_parse_template_views(text), (templated, literal)):
        window_size = max(min(len(item_terms), 13), 5)
        for shift in range(
            window_size - len(item_terms), len(doc_terms) - window_size + 1
        ):
            if _overlay_leaks(
                list(
                    zip(
                        doc_terms[max(shift, 0) : shift + len(item_terms)],
                        item_terms[max(-shift, 0) :],
                    )
                ),
                window_size,
            ):
                return True
    return False


def _overlay_leaks(pairs: list[tuple], window_size: int) -> bool:
    def matches_template(start: int) -> bool:
        window = pairs[start : start + window_size]
        return (
            all(doc_term[0] == item_term[0] for doc_term, item_term in window)
            and sum(doc_term[0] == doc_term[1] for doc_term, _ in window) >= 5
        )

    def is_consistent(i: int, j: int) -> bool:
        same_in_doc, same_in_item = (
            pairs[i][side] == pairs[j][side] for side in (0, 1)
        )
        return (
            j - i > canonical.MAX_BACKREF_DISTANCE
            or same_in_doc == same_in_item
            or (same_in_doc and pairs[i][0][0] != "NAME")
        )

    starts = range(len(pairs) - window_size + 1)
    runs = [
        list(run) for is_match, run in groupby(starts, matches_template) if is_match
    ]
    return any(
        all(doc_term == item_term for doc_term, item_term in pairs[i : i + window_size])
        for i in starts
    ) or any(
        all(
            is_consistent(*indices)
            for indices in combinations(range(run[0], run[-1] + window_size), 2)
        )
        for run in runs
    )
