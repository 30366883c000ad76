"""Pages and tool calls that are valid but unusual. All of them are made up for these tests."""

import time

import pytest

from feedstar.llm import main_text, tool_calls

PROSE = "The river rose by two metres during the night, and the old bridge at the mill had to be closed to all traffic until the water fell again."


@pytest.mark.parametrize("page", [
    '<div class="elementor-widget-container"><p>{}</div>',
    '<div class="container ad-free"><p>{}</div>',
    "<p title='it's good'>{}</p><p>It's dry.</p>",
    '<p title="a > b" data-x=\'"\'>{}</p>',
])
def test_articles_in_unusual_markup(page):
    assert PROSE in main_text.main_text(page.format(PROSE), main_text.trained_tree())


def test_long_lists_without_end_tags_take_linear_time():
    begin = time.monotonic()
    found = main_text.blocks("<ul>" + "<li>Item of a list<b>!</b></b></i></em>" * 60_000)
    assert len(found) == 60_000 and time.monotonic() - begin < 30


@pytest.mark.parametrize("value,kind,ok", [
    ("null", ["string", "null"], True), ("null", "null", True), ("1", ["string", "null"], False), ("true", "integer", False), ("true", ["integer", "boolean"], True),
    ('"$5"', "integer", False), ('"$a"', "integer", True), ('"$5"', "string", True), ("1", "date", False),
])
def test_argument_types(value, kind, ok):
    schema = {"properties": {"x": {"type": kind}}}
    assert (tool_calls.check_arguments(f'{{"x": {value}}}', schema, {"a"})[1] == []) == ok


def test_deeply_nested_arguments_are_no_json():
    text = '{"x": ' + "[" * 200_000 + "]" * 200_000 + "}"
    assert tool_calls.check_arguments(text, {"properties": {"x": {"type": "array"}}}) == (text, ["not JSON"])
