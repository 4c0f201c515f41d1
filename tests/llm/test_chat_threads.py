"""Tests for reconstructing threads from quoted replies. All messages and chat turns are synthetic."""

import random
import re
import textwrap

from curbside.llm.chat_threads import format_conversations, link_replies
from tests.llm.corpora import collect_by_id, random_text

MESSAGES = "message_id long, role string, text string"


def link_texts(spark, texts: dict):
    rows = [(message_id, None, text) for message_id, text in texts.items()]
    return link_replies(spark.createDataFrame(rows, MESSAGES).coalesce(2).cache())


def quote_text(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_reconstructs_random_threads_from_fully_quoted_replies(spark, as_if_huge):
    rng = random.Random(1)
    texts = {}
    expected = {}
    answered_ids = set()
    for message_id in range(300):
        body = textwrap.fill(random_text(message_id, 20), 50)
        if message_id % 100 == 0:
            texts[message_id], expected[message_id] = body, (
                body,
                None,
                message_id,
                0,
                message_id,
            )
            continue
        parent_id = max(message_id - rng.randint(1, 3), 0)
        quote = f"On some day, Someone wrote:\n{quote_text(texts[parent_id])}"
        texts[message_id] = (
            f"{body}\n\n{quote}" if message_id % 2 else f"{quote}\n\n{body}"
        )
        _, _, thread_id, turn, conversation_id = expected[parent_id]
        conversation_id = message_id if parent_id in answered_ids else conversation_id
        expected[message_id] = body, parent_id, thread_id, turn + 1, conversation_id
        answered_ids.add(parent_id)
    assert max(turn for _, _, _, turn, _ in expected.values()) > 40

    linked_df = link_texts(spark, texts)
    assert (
        collect_by_id(
            linked_df, "text", "parent_id", "thread_id", "turn", "conversation_id"
        )
        == expected
    )
    chunks = format_conversations(linked_df, max_turns=4).collect()
    assert sorted(
        turn.message_id for chunk in chunks for turn in chunk.messages
    ) == sorted(texts)
    for chunk in chunks:
        ids = [turn.message_id for turn in chunk.messages]
        assert [expected[message_id][1] for message_id in ids] == [
            chunk.replies_to,
            *ids[:-1],
        ]
        assert chunk.n_turns == len(ids) <= 4


def test_handles_rewrapped_trimmed_ambiguous_and_orphaned_quotes(spark):
    texts = {
        1: "Shall we meet at the old mill\non Friday?\n\nBring the maps.",
        2: "> shall we meet\r\n> at the old mill on Friday\r\nYes.\r\n > Bring the maps!\r\nSure.",
        3: ">on Friday?\nThanks",
        4: "Is the bridge open?",
        5: "> Is the bridge open?\nThanks",
        6: "> > on Friday?\n> Thanks\nBy its context.",
        7: "> Thanks\nThe latest earlier one.",
        8: "Thanks",
        9: ">> Is the bridge open?\n> A message that was lost.\nTo the grandparent.",
        10: "> Thanks\n> and a long passage that nobody here ever wrote\nToo little matches.",
        11: "> Quotes itself.\nQuotes itself.",
        12: "> Is the bridge open?",
        13: None,
        14: "a -> b\nAs she wrote:\nno quote",
    }
    actual = collect_by_id(link_texts(spark, texts), "parent_id", "text")
    parents = {
        message_id: parent_id
        for message_id, (parent_id, _) in actual.items()
        if parent_id
    }
    assert parents == {2: 1, 3: 1, 5: 4, 6: 3, 7: 5, 9: 4, 12: 4}
    assert [actual[message_id][1] for message_id in (1, 2, 12, 13)] == [
        texts[1],
        "Yes.\nSure.",
        "",
        "",
    ]
    assert actual[14][1] == texts[14]


def test_formats_edge_case_rows_as_chat_without_python_udfs(spark, tmp_path):
    long_text = "\n".join(random_text(seed, 8) for seed in range(6000))
    rows = [(1, "system", long_text), (1, "system", long_text), (None, "user", "no id")]
    rows += [
        (2, None, "A lesser text"),
        (2, None, f"Hi 100%s\n{quote_text(long_text)}"),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES).selectExpr(
        "*", "1 AS turn", "2 AS parent_id"
    )
    messages_df.write.parquet(str(tmp_path / "messages"))
    chats_df = format_conversations(
        link_replies(spark.read.parquet(str(tmp_path / "messages")))
    )
    expected = f"<|im_start|>system\n{long_text}<|im_end|>\n<|im_start|>assistant\nHi 100%s<|im_end|>\n"
    assert collect_by_id(chats_df, "chat") == {1: expected}
    assert not re.search(
        "Python|Pandas|Arrow", chats_df._jdf.queryExecution().toString()
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(link_texts(spark, {})).isEmpty()
