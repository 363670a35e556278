"""The reports over the documents table, column by column, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
import xxhash

from basketwise.llm import code_length, exact_dedup, language, licenses, secrets, simhash, term_prints

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def report(df, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def hexed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    expected = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hexed(t)) for i, t in texts.items()}
    assert report(exact_dedup.exact_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_secrets(spark, folder, texts):
    rules = [
        ("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        ("access", r"(AKIA[A-Z0-9]+)", 16),
        ("hex", r"([0-9a-f]+)", 32),
    ]
    found = report(secrets.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        places = [[(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(rule, t) if len(m[1]) >= least] for rank, (kind, rule, least) in enumerate(rules)]
        listed = [name for _, _, name in sorted(sum(places, []))]
        assert found[i][:4] == (*map(len, places), hexed(",".join(listed)))
        assert set(listed) <= set(found[i][4].split(","))


def test_texts_stay_out_of_the_join_with_findings(spark, scratch_dir):
    # Invented credentials.
    text = "token = abcdefgh1"
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = secrets.document_secrets(spark, scratch_dir)
    assert sorted(((r["doc_id"] or 0), r["n_assign"]) for r in found.collect()) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0), (3, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join LeftOuter") :].splitlines()[1]
    assert "sha2(" in joined and "struct(" not in joined


def test_near_copies(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        w = WORD.findall(t.translate(LOWER))
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {}
    for i in sorted(prints):
        reached = [i] if i not in component else []
        while reached:
            at = reached.pop()
            component[at] = i
            near = [j for j in prints if j not in component and (prints[at] ^ prints[j]).bit_count() <= 2]
            component |= dict.fromkeys(near, i)
            reached += near
    expected = {i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    assert report(simhash.near_copies(spark, folder), "fingerprint", "component_id") == expected


def test_license_phrases(spark, folder, texts):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = report(licenses.document_licenses(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(w)) if w[k : k + len(phrase.split())] == phrase.split()]
        at, labels = [k for k, _ in places], {label for _, label in places}
        assert found[i][:5] == (len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)))
        every = found[i][5].split(",") if found[i][5] else []
        assert labels <= set(every) and every == sorted(set(every)) and 0 <= found[i][6] <= 1


def test_base_scores(spark, folder, texts):
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts.items()}  # None ends a text
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total = counts.total()
    found = report(code_length.document_scores(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert found.keys() == texts.keys()
    for i, ws in tokens.items():
        assert found[i][:4] == (held_out[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert found[i][4] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel=1e-9)
        assert found[i][5] <= 0


def test_edited_texts(spark, folder, texts):
    ids = sorted(texts)
    found = report(term_prints.document_fingerprints(spark, folder), "n_chars", "edited_sha256", "fingerprint", "near_edited", "near_next")
    assert found.keys() == texts.keys()
    prints = defaultdict(set)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        t, part = texts[i], len(texts[i]) // 4
        assert found[i][:2] == (len(t), hexed(t[: len(t) - part] + texts[following][:part]))
        assert all(0 <= x <= 1 for x in found[i][3:])
        prints[t].add(found[i][2])
    assert all(len(p) == 1 for p in prints.values())


def test_language_columns(spark, folder, texts):
    langs = {r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang").distinct().collect()}
    found = report(language.document_languages(spark, folder), "held_out", "lang_pred", "score")
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        assert found[i][0] == (crc32(str(i).encode()) % 5 == 0)
        assert (found[i][1] == "und") == (not any(c.isalpha() for c in t))
        assert found[i][1] in langs | {"und"} and 0 <= found[i][2] <= 1
