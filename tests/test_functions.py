"""Unit tests for column expressions on hand-picked values. Malformed inputs are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bistrolake.functions import dates, display, geo, hours, json_text, listing, text
from tests import builders


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*inputs, expected)` cases."""

    def assert_cases(function, input_types, cases):
        schema = ", ".join(
            f"arg{index} {dtype}" for index, dtype in enumerate(input_types)
        )
        input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
        results = (
            input_df.select(function(*map(col, input_df.columns)))
            .toArrow()[0]
            .to_pylist()
        )
        assert [(*case[:-1], result) for case, result in zip(cases, results)] == cases

    return assert_cases


def test_clean_city_applies_each_rule_once_in_order(check):
    cases = [
        ("  port   MARLOW ", "Port Marlow"),
        ("Marlow (Old Town)", "Marlow"),
        ("Marlow, ", "Marlow"),
        ("marlow CA", "Marlow"),
        ("Marlow ca, (old town)", "Marlow"),
        ("Marlow, CA", "Marlow,"),
        ("Marlow ca ca", "Marlow Ca"),
        ("Santa Velmica", "Santa Velmica"),
        ("Marlow (a) (b)", "Marlow (A)"),
        ("Marlow (a (b)", "Marlow"),
        ("mid-city/o'hara&éLM", "Mid-City/O'hara&Élm"),
        ("\u00a0port\u00a0marlow\u2003\n", "Port\u00a0marlow"),
        ("port\x0bmarlow\t\r\nwest", "Port\x0bmarlow West"),
        ("(uptown)", ""),
        (None, None),
    ]
    check(text.clean_city, ["string"], cases)


def test_state_code_is_configurable(check):
    cases = [
        ("Marlow N.Y.", "Marlow"),
        ("Marlow NxYz", "Marlow NxYz"),
        ("Marlow CA", "Marlow CA"),
    ]
    check(lambda city: text.clean_place_name(city, "n.y."), ["string"], cases)


def test_fold_name_preserves_accents_and_non_latin_scripts(check):
    cases = [
        ("CAFÉ-Olé 7!", "caféolé7"),
        ("Вельма 🍜 ½", "вельма"),
        ("?!", ""),
        (None, None),
    ]
    check(text.fold_name, ["string"], cases)


def test_character_ngrams_use_code_points(check):
    cases = [("𠮷野𠮷野", ["𠮷野", "野𠮷"]), ("a", []), (None, None)]
    check(lambda name: text.character_ngrams(name, 2), ["string"], cases)


def test_popularity_score(check):
    cases = [
        (4.8, 2000, 36.487),
        (5.0, 3, 6.931),
        (4.0, 0, 0.0),
        (-1.0, 1, -0.693),
        (1.0, 2**63 - 1, 43.668),
        (4.0, -1, None),
        (math.inf, 9, None),
        (math.nan, 9, None),
        (None, 9, None),
        (4.0, None, None),
    ]
    check(listing.popularity_score, ["double", "bigint"], cases)


def test_category_titles_require_well_formed_json_array(check):
    cases = [
        ('[{"title": "A"}, {"alias": "b"}, {"title": "A"}]', ["A", None, "A"]),
        (' [3, null, [], {"title": "\\u00e9"}]\n', [None, None, None, "é"]),
        *(
            (invalid, [])
            for invalid in ('[{"title": "A"}', '[{"title": "A"}]]', "[{'title': 'A'}]")
        ),
        *(
            (other, [])
            for other in ('{"title": "A"}', '[{"title": "A"}]}', "null", "", None)
        ),
    ]
    check(listing.category_titles, ["string"], cases)


@pytest.mark.parametrize(
    "suffix", [',"x":1', ',"value":[]', '],"x":[1', '},"x":{"y":1', "}}"]
)
def test_json_with_trailing_content_is_rejected(check, suffix):
    for array in ('[{"title": "A"}]', '[{"title": "A"}, 3]'):
        check(listing.category_titles, ["string"], [(array + suffix, [])])
        check(json_text.is_json_array_or_null, ["string"], [(array + suffix, False)])
    check(
        hours.usable_periods,
        ["string"],
        [(builders.hours((0, "1100", "1400")) + suffix, [])],
    )


@pytest.mark.parametrize("sibling", ["", ", 7"])
def test_period_parsing_is_independent_of_sibling_elements(check, sibling):
    def parse_day_and_start(business_hours):
        period = hours.period_fields(hours.hour_blocks(business_hours)[0]["open"][0])
        return F.array(period["day_of_week"], period["start_time"])

    entries = [
        ('"day": 3.0, "start": "1100"', [None, 39_600]),
        ('"day": 3, "start": 1100.0', [3, None]),
        ('"day": "3", "start": 1100.0', [3, None]),
        ('"day": "3", "start": 1100', [3, 39_600]),
        ('"day": 3e0, "start": "1100"', [None, 39_600]),
    ]
    cases = [
        (f'[{{"open": [{{{entry}}}{sibling}]}}]', expected)
        for entry, expected in entries
    ]
    duplicate_key_case = (
        '[{"open": [{"day": "3", "start": "1100", "x": 1, "x": 2}]}]',
        [3, 39_600],
    )
    check(parse_day_and_start, ["string"], [*cases, duplicate_key_case])


def test_is_json_array_or_null_rejects_other_text(check):
    valid = [None, "null", " null\n", "[]", '[1, "a", {"b": [2]}]']
    invalid = ["", "NULL", "{}", '"[]"', "[1,]", "[] []", "[NaN]", "[", '["\\x"]']
    cases = [(value, value in valid) for value in valid + invalid]
    check(json_text.is_json_array_or_null, ["string"], cases)


def test_parse_hhmm_requires_valid_four_digit_time(check):
    invalid_times = ["2400", "1175", "930", "09:30", "0930\n", "+930", "٠٩٣٠", "", None]
    cases = [("0000", 0), ("2359", 86_340), *((value, None) for value in invalid_times)]
    check(hours.parse_hhmm, ["string"], cases)


def test_weekdays_start_on_monday(check):
    check(
        hours.day_name,
        ["bigint"],
        [(0, "Monday"), (6, "Sunday"), (-1, None), (2**32, None)],
    )
    check(
        hours.day_number, ["string"], [("Monday", 0), ("Sunday", 6), ("monday", None)]
    )


def test_overnight_hours_with_and_without_next_day_carryover(check):
    def apply_both_rules(business_hours, day, at_time):
        period = hours.usable_periods(business_hours)[0]
        return F.array(
            *(hours.covers_moment(period, day, at_time, rule) for rule in (False, True))
        )

    daytime = builders.hours((0, "1100", "2200", False))
    monday_overnight, sunday_overnight = (
        builders.hours((day, "1700", "0200", True)) for day in (0, 6)
    )
    cases = [
        (daytime, 0, 11 * 3600, [True, True]),
        (daytime, 0, 22 * 3600, [True, True]),
        (daytime, 0, 22 * 3600 + 1, [False, False]),
        (monday_overnight, 0, 23 * 3600, [True, True]),
        (monday_overnight, 0, 3600, [True, False]),
        (monday_overnight, 1, 3600, [False, True]),
        (sunday_overnight, 0, 7200, [False, True]),
        (builders.hours((0, "0000", "0000", True)), 0, 43_200, [True, True]),
        (builders.hours((0, "0000", "0000")), 0, 43_200, [False, False]),
    ]
    check(apply_both_rules, ["string", "int", "int"], cases)


def test_date_functions_use_utc(check):
    q1_end = builders.at("2024-03-31T23:59:59.999999")
    q2_start = builders.at("2024-04-01")
    quarter_cases = [
        (q1_end, date(2024, 1, 1)),
        (q2_start, date(2024, 4, 1)),
        (None, None),
    ]
    check(dates.utc_quarter, ["timestamp"], quarter_cases)
    check(dates.minute_of_week, ["timestamp"], [(q1_end, 10_079), (q2_start, 0)])
    check(dates.utc_hour, ["timestamp"], [(q1_end, builders.at("2024-03-31T23:00"))])


def test_haversine(check):
    cases = [
        (0.0, 0.0, 1.0, 0.0, 111_195),
        (0.0, 179.5, 0.0, -179.5, 111_195),
        (90.0, 0.0, 90.0, 77.0, 0),
        (12.0, 10.0, -12.0, -170.0, 20_015_087),
        (None, 0.0, 1.0, 0.0, None),
    ]
    check(lambda *coords: F.round(geo.haversine_m(*coords)), ["double"] * 4, cases)


def test_rating_line_uses_plain_decimals_and_skips_missing_parts(check):
    cases = [
        (4.0, 12_000, "⭐ 4.0 (12000 reviews)"),
        (4.35, None, "⭐ 4.35"),
        (0.00001, None, "⭐ 0.00001"),
        (1e7, None, "⭐ 10000000.0"),
        (math.nan, None, "⭐ nan"),
        (-math.inf, None, "⭐ -inf"),
        (None, -1, "(-1 reviews)"),
        (None, None, ""),
    ]
    check(display.rating_line, ["double", "bigint"], cases)


def test_label_transactions_preserves_unmapped_codes(check):
    codes = ["pickup", "Pickup", None, "restaurant_reservation", "pickup"]
    cases = [
        (codes, ["Pickup", "Pickup", None, "Reservations", "Pickup"]),
        ([], []),
        (None, None),
    ]
    check(display.label_transactions, ["array<string>"], cases)


def test_format_mean_uses_fixed_decimals_and_no_thousands_separator(check):
    cases = [
        (4.0, "4.00"),
        (1234.567, "1234.57"),
        (3.7749999999999995, "3.78"),
        (None, "–"),
    ]
    check(lambda mean: display.format_mean(mean, 2), ["double"], cases)
