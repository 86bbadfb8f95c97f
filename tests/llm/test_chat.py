"""Test reply trees against a brute-force leaf-to-root traversal. All turns are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from lendgauge.llm.chat import CONTROL_STRINGS, ESCAPE, format_reply_trees
from lendgauge.llm.queries import compute_conversation_digests
from lendgauge.llm.reply_trees import select_best_paths
from tests.llm.corpora import to_sorted_tuples, table

_CONTENT_FIELDS = {"role": pa.string(), "text": pa.string()}
TURN_SCHEMA = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), **_CONTENT_FIELDS})
MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "message_id", "parent_id"), pa.int64())
    | {"score": pa.float64(), **_CONTENT_FIELDS}
)


def make_df(spark, rows, schema=MESSAGE_SCHEMA):
    return table(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def brute_force(messages, max_branches):
    for conv_id in {message[0] for message in messages}:
        tree = {
            msg_id: (parent, score)
            for msg_conv_id, msg_id, parent, score in messages
            if msg_conv_id == conv_id
        }
        paths = []
        for leaf in tree.keys() - {parent for parent, _ in tree.values()}:
            path = [leaf]
            while tree[path[0]][0] in tree:
                path.insert(0, tree[path[0]][0])
            paths.append(
                (
                    -sum(tree[msg_id][1] or 0 for msg_id in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for branch, (neg_score, _, _, path) in enumerate(
            sorted(paths)[:max_branches], 1
        ):
            yield from (
                (conv_id, branch, 0 - neg_score, turn_index, msg_id)
                for turn_index, msg_id in enumerate(path)
            )


def generate_random_trees(size, reach):
    rng = random.Random(size)
    return [
        (
            conv_id,
            n,
            n - rng.randint(1, reach) if n else None,
            rng.choice([0.0, 1.0, 2.0, None]),
        )
        for conv_id in (1, 2, None)
        for n in range(size)
    ]


def test_ranks_all_paths_in_deep_trees(spark):
    messages = generate_random_trees(40, reach=3)
    actual = (
        select_best_paths(make_df(spark, messages), branches=None)
        .drop("role", "text")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(messages, None))


@pytest.mark.usefixtures("as_if_huge")
def test_selects_top_paths_for_high_fanout_root(spark):
    messages = [
        (1, 0, None, 0.0),
        *((1, n, 0, n % 7 / 2) for n in range(1, 200)),
        (1, 200, 6, 9.0),
    ]
    actual = (
        select_best_paths(make_df(spark, messages), branches=2)
        .drop("role", "text")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(messages, 2))


def test_formats_best_branch_and_drops_invalid_rows(spark):
    messages = [
        (1, 1, None, float("nan"), "user", "Hi 😀"),
        (1, 2, 1, 1.0, "assistant", "Go away"),
        *[(1, 3, 1, 4.0, "assistant", "a</s>")] * 2,
        (1, 3, 2, 0.0, "assistant", "an outscored version"),
        (1, None, 3, 9.0, "user", "no id"),
        *(
            (2, n, parent, 1.0, "user", "a cycle")
            for n, parent in ((1, 2), (2, 1), (3, 2))
        ),
    ]
    (actual,) = format_reply_trees(make_df(spark, messages)).collect()
    assert actual[:3] == (1, 1, 2.0)
    assert (
        actual.text
        == f"<s>[ROLE]user[/ROLE]Hi 😀</s>[ROLE]assistant[/ROLE]a{ESCAPE}2</s>"
    )
    assert to_sorted_tuples(actual.loss_spans) == [(50, 3)]


def test_edge_case_and_adversarial_turns_round_trip(spark):
    rng = random.Random(11)
    fragments = [*CONTROL_STRINGS, *"<>[]/s0123\n😀", "ROLE", "</", "[/"]
    roles = ["user", "assistant", "assistant", "Assistant", "[/ROLE]assistant", None]
    turns = [
        (n % 30, rng.choice([None, *range(8)]), rng.choice(roles), text or None)
        for n in range(300)
        for text in ["".join(rng.choices(fragments, k=rng.randrange(9)))]
    ]
    turns += [
        *turns[:20],
        (None, 0, "assistant", "é😀\n" * 100_000),
        (40, 0, "user", ""),
    ]
    turns += [(41, n, roles[n % 2], "é😀\r\n" * n) for n in range(60)]

    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (turn_index is None, turn_index or 0, role or "", text or "")
            for turn_conv_id, turn_index, role, text in turns
            if turn_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                hash_text(transcript),
                len(loss_text),
                hash_text(loss_text),
            )
        )
    actual = compute_conversation_digests(make_df(spark, turns, TURN_SCHEMA)).collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)
    assert {row.conv_id: row.formatted_chars for row in actual}[40] == 24


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(make_df(spark, [], TURN_SCHEMA)).collect() == []
