"""Byte and word windows that occur earlier, against plain loops."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from corpus import SCHEMA, documents
from rainledger.llm import byte_windows, repeats, word_windows
from rainledger.llm.byte_windows import remove_repeated_bytes
from rainledger.llm.word_windows import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(units_of, length, join, other_document):
    first, texts = {}, {}
    for doc_id, text, *_ in documents():
        texts[2**63 - 1 if doc_id is None else doc_id] = units_of(text or "")
    for doc_id in sorted(texts):
        for at in range(len(texts[doc_id]) - length + 1):
            first.setdefault(join(texts[doc_id][at:at + length]), (doc_id, at))
    kept = {}
    for doc_id, units in texts.items():
        gone = set()
        for at in range(len(units) - length + 1):
            earliest = first[join(units[at:at + length])]
            if earliest[0] < doc_id or (not other_document and earliest < (doc_id, at)):
                gone.update(range(at, at + length))
        left = [unit for at, unit in enumerate(units) if at not in gone]
        kept[None if doc_id == 2**63 - 1 else doc_id] = (len(units), len(gone), hashlib.sha256(join(left)).hexdigest())
    return kept


def test_repeated_words_match_a_plain_loop(spark):
    rows = remove_repeated_words(spark.createDataFrame(documents(), SCHEMA)).collect()
    expected = _expected(WORD.findall, 20, lambda units: " ".join(units).encode(), other_document=False)
    assert len(rows) == len(documents())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected


def test_repeated_bytes_match_a_plain_loop(spark):
    rows = remove_repeated_bytes(spark.createDataFrame(documents(), SCHEMA)).collect()
    expected = _expected(str.encode, 50, bytes, other_document=True)
    assert len(rows) == len(documents())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == expected


@pytest.mark.parametrize("method", ["bytes", "words"])
def test_a_large_bucket_is_compared_in_parts(monkeypatch, method):
    """However many windows share a minimiser, one comparison holds a bounded number of bytes."""
    length, compared, found = (50 if method == "bytes" else 20), [], []
    chosen = {"bytes": byte_windows, "words": word_windows}[method].windows_of(length)

    def repeated(units, smallest):
        compared.append(len(units.data))
        return chosen.repeated(units, smallest)

    # Made-up texts: each is another mixture of made-up words, and every fifth repeats one before it.
    draw = random.Random(5)
    texts = [" ".join(f"word{draw.randrange(500)}" for _ in range(60)) for _ in range(400)]
    texts = [texts[i // 2] if i % 5 == 4 else text for i, text in enumerate(texts)]
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [text]}) for i, text in enumerate(texts)]
    rows = pa.Table.from_batches(repeats._deal(chosen, 1)(batches))
    for most in (10**9, 20_000):
        monkeypatch.setattr(repeats, "COMPARED_BYTES", most)
        compared.clear()
        spans = repeats._compare(chosen._replace(repeated=repeated))(rows).to_pylist()
        found.append({(s["doc_id"], unit) for s in spans for unit in range(s["first"], s["first"] + s["units"])})
    assert found[0] and found[0] == found[1]
    assert len(compared) > 5 and max(compared) <= 20_000


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
