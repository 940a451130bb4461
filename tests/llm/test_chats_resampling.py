"""Conversation repair, chat formatting and importance resampling against plain Python. All turns and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tagwatch.llm import chat_format, dialogue_repair, resampling

INITIALS = {0: " ", 1: "s", 2: "u", 3: "a"}


def brute_repair(codes: list[int]) -> tuple[int, str]:
    """The cheapest of all edits, by trying every one of them."""
    best = (10**9, "")
    options = []
    for code in codes:
        role, fault = divmod(code, 4)
        extra = 3 * (fault == dialogue_repair.CUT)
        own = [(4, "D", "")]
        if fault < dialogue_repair.BLANK:
            own += [(extra, "K", INITIALS[role]), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options.append([(c + 3 * len(put), "I" * len(put) + e, put + r) for c, e, r in own for put in ("", "u", "a")])
    for choice in product(*options, [(3 * len(x), "I" * len(x), x) for x in ("", "a", "ua")]):
        cost = sum(c for c, _, _ in choice)
        if cost <= best[0] and re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in choice)):
            best = min(best, (cost, "".join(e for _, e, _ in choice)))
    return best


def test_block_tables_find_the_cheapest_first_edits():
    tables = dialogue_repair.BlockTables()
    rng = np.random.default_rng(1)
    cases = [list(p) for n in range(3) for p in product(range(16), repeat=n)] + [rng.integers(0, 16, 4).tolist() for _ in range(60)]
    for codes in cases:
        assert tables.repair([dialogue_repair.CODES[ord(f"{c:x}")] for c in codes]) == brute_repair(codes), codes


def test_long_conversations_are_repaired_piece_by_piece():
    tables = dialogue_repair.BlockTables()
    user, assistant = 4 * dialogue_repair.USER, 4 * dialogue_repair.ASSISTANT
    assert tables.repair([user, assistant] * 50_000) == (0, "K" * 100_000)
    assert tables.repair([user, assistant] * 9 + [user, user, assistant]) == (3, "K" * 19 + "IKK")


CHATS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 3, "user", "no end"),
    (2, None, "system", "Be kind."), (2, 5, "user", "\t "), (2, 9, "assistant", "Yes. "),
    (3, 0, None, None), (None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody."), (4, 7, "assistant", "é."), (4, 2, "user", "Ok?")]
CHAT_SCHEMA = "conv_id long, turn long, role string, text string, id int, audit int"


@pytest.fixture(scope="module")
def chats(spark):
    return spark.createDataFrame([(*row, 1, 2) for row in CHATS], CHAT_SCHEMA)


def test_repaired_conversations(spark, chats):
    got = {r["conv_id"]: r for r in dialogue_repair.repair(chats).collect()}
    assert {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, r in got.items()} == {
        1: (1, 0, 1, 1, 1, 8, "KKDD"), 2: (3, 1, 0, 0, 0, 7, "KDIK"), 3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 4: (4, 0, 0, 0, 0, 0, "KK")}
    texts = {1: "user:Hello.\nassistant:Hi!", 2: "system:Be kind.\nuser:\nassistant:Yes. ", 3: "",
             None: "user:Who?\nassistant:Nobody.", 4: "user:Ok?\nassistant:é."}
    assert {k: r["repaired_sha256"] for k, r in got.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
    assert dialogue_repair.repair(chats.limit(0)).count() == 0


def test_a_conversation_of_many_spans_stays_in_order(spark):
    n = 3 * dialogue_repair.SPAN
    rows = spark.range(n).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    r = dialogue_repair.repair(rows.repartition(7)).first()
    whole = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(n))
    assert (r["cost"], r["audit"], r["repaired_sha256"]) == (0, "K" * n, hashlib.sha256(whole.encode()).hexdigest())


def test_formatted_chats_read_back_exactly(spark, chats):
    odd = [(5, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok<\\|im_end|><|line|>"), (5, 1, "assistant", "a < b <|im_end|>\\"),
           (5, 2, "us\ner<|im_end|>", ""), (6, 0, "assistant", "x" * 50_000 + "$1\\$2")]
    rows = chats.select("conv_id", "turn", "role", "text").union(spark.createDataFrame(odd, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in chat_format.read_chats(chat_format.format_chats(rows)).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text in [r[:4] for r in CHATS] + odd:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == turns.keys()
    for conv, all_turns in turns.items():
        r, all_turns = got[conv], sorted(all_turns)
        learnt = "".join(t for _, role, t in all_turns if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for _, role, t in all_turns)
        assert (r["n_turns"], r["turns_sha256"]) == (len(all_turns), hashlib.sha256(whole.encode()).hexdigest()), conv
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest()), conv
    assert {k for k, r in got.items() if r["legal"]} == {None, 2, 4}
    assert chat_format.format_chats(rows.limit(0)).count() == 0


def test_only_learnt_texts_are_under_the_loss(spark, chats):
    r = chat_format.format_chats(chats.where("conv_id = 4")).first()
    assert [(s["text"], s["loss"]) for s in r["segments"]] == [
        ("<|im_start|>user\n", False), ("Ok?", False), ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False), ("é.", True), ("<|im_end|>\n", False)]


def brute_sample(docs, target, percent, least, width, buckets):
    def hashed(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[i:i + n]) for n in range(1, width + 1) for i in range(len(w) - n + 1)]
        return len(w), [zlib.crc32(x.encode()) % buckets for x in runs]

    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(hashed(text)[1])
    for text in target:
        wanted.update(hashed(text)[1])
    s_all, t_all, rows = sum(own.values()), sum(wanted.values()), []
    for i, text in docs:
        n, found = hashed(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((own[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    ranked = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    place = Counter(range(1, len(ranked) * percent // 100 + 1))
    ranks = defaultdict(list)
    for k, r in zip(place, ranked):
        ranks[r].append(k)
    return sorted(((i, n, w, s, ranks[i, m, n, w, s].pop(0) if ranks[i, m, n, w, s] else None) for i, m, n, w, s in rows), key=str)


@pytest.mark.parametrize(("percent", "width"), [(10, 1), (50, 2), (100, 1), (1, 1)])
def test_resampling_draws_what_a_full_sort_draws(spark, percent, width):
    rng = np.random.default_rng(2)
    docs = [(i, " ".join(f"W{x}é," for x in rng.integers(0, 60, rng.integers(0, 40)))) for i in range(90)]
    docs += [(None, "W1 w2 w3 w4 w5 w6"), (90, None), (91, ""), (92, "\x00\x7f!"), *docs[40:44], *docs[40:44]]
    target = ["w1é w2é w3é", "w4é " * 30, None, ""]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, id int, score string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(rows, goal, percent=percent, least_words=5, seed=7, width=width, buckets=50)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_sample(docs, target, percent, 5, width, 50)


def test_resampling_of_tied_scores_and_empty_tables(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'same words' AS text")
    out = resampling.resample(docs, docs.select("text"), percent=40, least_words=1)
    assert sorted(r["rank"] for r in out.where("rank IS NOT NULL").collect()) == list(range(1, 121))
    assert resampling.resample(docs.limit(0), docs.select("text")).count() == 0
    assert resampling.resample(docs, docs.select("text").limit(0), least_words=3).where("rank IS NOT NULL").count() == 0


def test_cutoff_is_found_by_counting(spark):
    rng = np.random.default_rng(4)
    values = [*rng.integers(-2**62, 2**62, 200).tolist(), *[5] * 50]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 60, 120, 250):
        value = sorted(values, reverse=True)[k - 1]
        assert resampling.cutoff(rows, "v", k) == (value, sum(v > value for v in values))
