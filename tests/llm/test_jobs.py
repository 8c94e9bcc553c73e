"""The jobs over a folder of tables, digests included, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlake.llm import mixing, packing, pieces, pii, quality, sharding, simhash, substrings
from tests.llm.test_duplicates import slow_fingerprint, smallest_reachable
from tests.llm.test_texts import slow_counts
from tests.llm.texts import documents, rows


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def data() -> list[tuple]:
    passage = "a passage of well over one hundred bytes that two documents share, and that only the first of them may keep in the end. "
    # Made up for the test: addresses and numbers of every kind, some of them invalid.
    private = "mail x.y@host.example, 10.0.0.256 10.0.0.255, card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +44 (20) 7946 0958 +1-2"
    extra = [(200, passage + "one", "en", "s0", 1, 1.0, "c"), (201, "two " + passage, "en", "s1", 1, 1.0, "c"), (202, private, "en", "s1", 1, 1.0, "c")]
    return rows(seed=8) + extra


@pytest.fixture(scope="module")
def folder(spark, data, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, data).write.parquet(f"{base}/documents.parquet")
    labels = [(row[0], int(row[0] % 3 > 0), int(row[0] % 5 == 0)) for row in data]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def by_id(found, *columns: str) -> dict:
    result = {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect()}
    assert len(result) == found.count()
    return result


def test_pieces(spark, data, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    ids = {row[0]: model.encode(row[1] or "") for row in data}
    expected = {k: (len(v), sha(",".join(map(str, v))), sha(model.decode(v))) for k, v in ids.items()}
    assert by_id(pieces.document_pieces(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    def matches(pattern: str, fits) -> list[tuple[int, int]]:
        return [m.span() for m in re.finditer(pattern, text) if fits(re.sub(r"[^0-9]", "", m[0]), m[0])]

    def luhn(digits: str, _: str) -> bool:
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    return {
        "email": matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda *_: True),
        "ip": matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda _, m: all(int(p) <= 255 for p in m.split("."))),
        "card": matches(r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": matches(r"\+[0-9][\x20().0-9-]+[0-9]", lambda digits, _: 8 <= len(digits) <= 15),
    }


def test_personal_data(spark, data, folder):
    expected = {}
    for row in data:
        spans = plain_spans(row[1] or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in found)
        expected[row[0]] = (*map(len, spans.values()), sha(listed))
    assert by_id(pii.document_personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected
    assert all(expected[202][:4])


def test_quality(spark, data, folder):
    found = by_id(quality.document_quality(spark, folder), *quality.COUNTS, "base_failed", "kept")
    assert {k: v[:5] for k, v in found.items()} == {row[0]: slow_counts(row[1]) for row in data}
    assert all(v[5] == (v[0] < 50 or 100 * v[4] > 50 * v[0]) and not (v[5] and v[6]) for v in found.values())


def test_near_duplicates(spark, data, folder):
    prints = {row[0]: slow_fingerprint(row[1]) for row in data}
    linked = [(a, b) for a in prints for b in prints if a < b and bin(prints[a] ^ prints[b]).count("1") <= 3]
    roots = smallest_reachable(prints, linked)
    expected = {k: (f"{prints[k]:016x}", roots[k]) for k in prints}
    assert by_id(simhash.document_near_duplicates(spark, folder), "fingerprint", "component_id") == expected


def test_repeated_passages(spark, data, folder):
    seen, expected = set(), {}
    for row in sorted(data, key=lambda row: row[0]):
        text = (row[1] or "").encode()
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 99):
            if (part := text[at : at + 100]) in seen:
                gone[at : at + 100] = True
            seen.add(part)
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if text else 0
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[row[0]] = (len(text), int(gone.sum()), runs, sha(kept))
    assert by_id(substrings.document_repeats(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert expected[201][1] > 100


def test_packed_sequences(spark, data, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {row[0]: np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4") for row in data}
    found = packing.packed_documents(spark, folder).collect()
    for r in found:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and zlib.crc32(piece.tobytes()) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
    assert sum(r["length"] for r in found) == sum(map(len, ids.values()))


def test_shards(spark, data, folder):
    found = by_id(sharding.document_shards(spark, folder), "size", "text_crc32", "shard", "slot", "grown_shard")
    texts = {row[0]: (row[1] or "").encode() for row in data}
    assert {k: v[:2] for k, v in found.items()} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    for shard in range(8):
        slots = sorted(v[3] for v in found.values() if v[2] == shard)
        assert slots == list(range(len(slots)))
    assert all(v[4] in (v[2], 8) for v in found.values())


def test_mixture(spark, data, folder):
    words = {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in data}
    of = {row[0]: row[3] for row in data}
    held = {s: sum(n for k, n in words.items() if of[k] == s) for s in set(of.values())}
    found = by_id(mixing.source_mixing(spark, folder), "size", "source_size", "target", "taken")
    assert {k: v[:2] for k, v in found.items()} == {k: (words[k], held[of[k]]) for k in words}
    assert all(v[3] % max(v[0], 1) == 0 and v[3] <= 3 * v[0] for v in found.values())
    targets = {of[k]: v[2] for k, v in found.items()}
    assert sum(targets.values()) == pytest.approx(sum(held.values()))
