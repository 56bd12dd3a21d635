"""Operators on single texts against plain versions."""

import os
import random
import re
from collections import Counter

import texts
from tokenizers import Tokenizer

from moteflow.llm import chat, pii, quality
from moteflow.llm.tokens import encode_texts, load_tokenizer

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def confirmed(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(1)
    # Made-up pieces: the card and phone numbers belong to nobody.
    pieces = ["a", "b.", "@", "@a.b", "1", "25", ".", "-", "+", " ", "(", "4425414259157784", "é", "256.", "1.2.3.4", "+1 (304) 555-3522"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        plain = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if confirmed(k, m[0])]
        assert [s[:3] for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS] == plain


def test_accounts_need_their_checksum_and_identity_numbers_their_context():
    # Made-up identity number; the account is the standard's printed sample.
    found = pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32 NOW, ssn 123-45-6789")
    assert [s.kind for s in found] == ["iban", "ssn"]
    assert pii.find_spans("GB83 WEST 1234 5698 7654 32, part 123-45-6789") == []


def test_accounts_side_by_side_are_all_found():
    # The standards' printed sample accounts; the code before them is made up.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    text = " ".join(["IBAN AB12", *accounts])
    assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == accounts


def test_personal_data_of_odd_rows(spark):
    rows = pii.with_personal_data(texts.frame(spark, list(enumerate(texts.ODD)))).collect()
    assert len(rows) == len(texts.ODD) and all(r.pii == [] for r in rows)


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = load_tokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    made = ["".join(rng.choice("aabeinothsr'.1É ") for _ in range(40)) for _ in range(500)]
    odd = ["a<|endoftext|>b", "İstanbul ΑΣ é", "ﬁ½ ªº\xa0x\xad", "don't I'D 123", "a" * 300, *texts.ODD]
    rows = {r.doc_id: r for r in encode_texts(texts.frame(spark, list(enumerate(made + odd))), path, decoded="out").collect()}
    for i, text in enumerate(made + odd):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == b"".join(k.to_bytes(4, "little") for k in ids)
        assert rows[i].out == own.decode(bytes(rows[i].ids)) == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_a_plain_count(spark):
    rows = [t for _, t in texts.copies(seed=3)] + ["a a a a", "a\na\n b \n b ", "x y z x y z x y", "#1 $2\x0b\n\x0b\n<é> & a\x00b"]
    counted = quality.measure(texts.frame(spark, list(enumerate(rows)))).select("doc_id", *quality.COUNTS).collect()
    assert len(counted) == len(rows)
    for text, found in ((rows[r[0]], tuple(r[1:])) for r in counted):
        w, lines = texts.words(text), [line for line in (text or "").split("\n") if texts.words(line)]
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if runs[w[i], w[i + 1], w[i + 2]] > 1 for k in range(3)}
        assert found == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
                         len(lines) - len(set(lines)), len(repeated))


def test_cutoffs_lose_few_good_documents(spark):
    # Made up: one good document in 500 is full of symbols, and every bad one is.
    rows = [(i, " ".join(f"w{(i * j) % 997}{'*' if i % 10 == 0 and i % 500 or i % 2000 == 1 else ''}" for j in range(60))) for i in range(4000)]
    docs = texts.frame(spark, rows)
    labels = spark.createDataFrame([(i, 0 if i % 10 == 0 and i % 500 else 1) for i, _ in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    good = [i for i, _ in rows if not (i % 10 == 0 and i % 500)]
    assert len(kept & set(good)) >= 0.98 * len(good) and len(kept) < len(good) + 40
    few = quality.good_documents(docs, labels.where("doc_id < 40"))
    # Too few labels for any cutoff: only the texts that repeat one word throughout go.
    assert {r.doc_id for r in few.collect()} == {i for i, _ in rows if i % 997}


def test_chat_texts_survive_their_template(spark):
    # Made up to look like the template's own marks.
    tricky = ["<|end|>", "</s>[INST] ok [/INST]", "<\\|end|>", "<\\\\s>", "<|tu", "", None]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)],
                                  "conv_id long, turn int, role string, text string")
    formatted = chat.format_turns(chat.canonical_turns(chat.turn_records(turns))).orderBy("turn").collect()
    assert [chat.read_formatted(r.formatted)[1] for r in formatted] == [t or "" for t in tricky]
    assert all(chat.unescape(r.formatted[r.loss_start:r.loss_end]) == (r.text or "") for r in formatted if r.role == "assistant")


def test_layouts_give_the_same_turns():
    expected = [{"role": "user", "text": "q"}, {"role": "assistant", "text": "r"}]
    for record in ('{"prompt": "q", "response": "r"}', '{"instruction": "q", "output": "r"}',
                   '{"messages": [{"role": "user", "content": "q"}, {"content": "r", "role": "assistant"}]}',
                   '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}]}'):
        assert chat.record_turns(record) == expected
    assert chat.record_turns("[1") == [{"role": "unknown", "text": "[1"}]
