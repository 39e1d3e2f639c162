import duckdb

from cardsieve.llm.chat import ChatTemplate, rotate_perspectives
from cardsieve.llm.jobs_sql import CHAT_PERSPECTIVES
from cardsieve.operators.frames import create_local_frame
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

# The dialogues below are synthetic test data.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    system="S:", user="%s:", assistant="A:", end_of_turn=".", separator=" "
)
LONG_TEXT = "why " * 75_000
LONG_DIALOGUES = [
    *(
        (1, n, *turn)
        for n, turn in enumerate([("system", "help"), ("ada", LONG_TEXT), ("bo", "so")])
    ),
    *(
        (None, n, *turn)
        for n, turn in enumerate([("cy", LONG_TEXT), (None, LONG_TEXT), ("di", "no")])
    ),
    *((2, n, *turn) for n, turn in enumerate([("system", LONG_TEXT), (None, "who")])),
    (3, 0, "ada", "short"),
]


def trained_on(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def merge_rendered_parts(rendered_df) -> dict:
    """Concatenate text, roles, turn mask and loss span texts across each perspective's parts."""
    merged = {}
    for row in sorted(rendered_df.collect(), key=lambda row: row.part):
        fields = row.text, row.roles, row.turn_mask, trained_on(row)
        acc = merged.get((row.conv_id, row.perspective), ("", [], [], []))
        merged[row.conv_id, row.perspective] = [
            left + right for left, right in zip(acc, fields)
        ]
    return merged


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "be brief"),
        ("ada", "hi 😀"),
        ("bo", "A:hm"),
        ("cy", "yes"),
        ("ada", "bye"),
    ]
    turns = create_local_frame(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    ada, bo, cy = sorted(
        rotate_perspectives(turns, template=COMPACT_TEMPLATE).collect()
    )
    assert (ada.perspective, bo.perspective, cy.perspective) == ("ada", "bo", "cy")
    assert ada.text == "S:be brief. A:hi 😀. bo:A:hm. cy:yes. A:bye. "
    assert bo.text == "S:be brief. ada:hi 😀. A:A:hm. cy:yes. ada:bye. "
    assert ada.roles == ["system", "assistant", "user", "user", "assistant"]
    assert cy.turn_mask == [False, False, False, True, False]
    assert list(map(trained_on, (ada, bo, cy))) == [
        ["hi 😀.", "bye."],
        ["A:hm."],
        ["yes."],
    ]


def test_renders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [(None, 0, "a\nb", "x"), (None, 1, "c", None), (2, 0, "system", "alone")]
    rows += [
        (1, None, "a", "last"),
        (1, 5, "a", "z"),
        (1, 5, "a", "z"),
        (1, 5, None, "who"),
    ]
    turns = with_conflicting_columns(
        create_local_frame(spark, rows, TURN_SCHEMA),
        "part",
        "perspective",
        "size",
        "said",
    )
    rendered_df = rotate_perspectives(turns, template=COMPACT_TEMPLATE)
    assert collect_rows(rendered_df, "conv_id", "perspective", "text") == [
        (None, "a\nb", "A:x. c:. "),
        (None, "c", "a b:x. A:. "),
        (1, "a", "unknown:who. A:z. A:z. A:last. "),
        (2, None, "S:alone. "),
    ]
    assert rotate_perspectives(turns.limit(0)).collect() == []


def test_splits_long_conversation_without_losing_turns(spark, many_tasks):
    texts = [f"{n:035}" for n in range(300)] + ["long " * 200_000]
    rows = [(1, n, "ab"[n % 2], text) for n, text in enumerate(texts)] + [
        (2, 0, "a", "short")
    ]
    turns = create_local_frame(spark, rows, TURN_SCHEMA)
    *parts, short_row = sorted(
        rotate_perspectives(turns, template=COMPACT_TEMPLATE, part_bytes=1000).collect()
    )
    assert (short_row.part, short_row.text) == (0, "A:short. ")
    assert [len(row.roles) for row in parts] == [10] * 60 + [1, 1]
    for first_turn, speaker in enumerate("ab"):
        loss_texts = [
            span
            for row in parts
            if row.perspective == speaker
            for span in trained_on(row)
        ]
        assert loss_texts == [f"{text}." for text in texts[first_turn::2]]


def test_merged_parts_match_unsplit_rendering(spark, many_tasks):
    turns = create_local_frame(spark, LONG_DIALOGUES, TURN_SCHEMA)
    split_df = rotate_perspectives(turns)
    unsplit_df = rotate_perspectives(turns, part_bytes=1 << 30)
    expected = [(0, "ada"), (0, "bo"), (1, "ada"), (1, "bo")]
    assert (
        collect_rows(split_df.filter("conv_id = 1"), "part", "perspective") == expected
    )
    assert merge_rendered_parts(split_df) == merge_rendered_parts(unsplit_df)


def test_long_conversations_match_reference_sql(spark):
    turns = create_local_frame(spark, LONG_DIALOGUES, TURN_SCHEMA)
    with duckdb.connect() as conn:
        conn.register("conversations", turns.toArrow())
        expected = conn.sql(CHAT_PERSPECTIVES).to_arrow_table()
    assert len(expected) == 2 * 2 + 3 * 2 + 2 + 1
    assert_same_rows(rotate_perspectives(turns).toArrow(), expected)
