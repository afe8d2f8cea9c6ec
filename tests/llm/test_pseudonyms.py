import datetime

import pytest

from loanbook.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymise_texts, with_pseudonyms

KEY = b"test"
# All values here are made up for the test.
VALUES = {
    "card": ["4263429643439180", "4263 4296 4343 9180"], "phone": ["+1 (755) 555-3798", "+49 151 1234 5678"],
    "mail": ["jo.81@mail7.example.com"], "ip": ["21.128.71.59"], "date": ["2021-02-28", "31.12.1999"],
    "iban": ["DE89 3704 0044 0532 0130 00"], "social": ["123-45-6789"],
}


def test_a_permutation_of_every_size_maps_one_to_one_and_back():
    for size in (1, 2, 3, 10, 257, 1000):
        images = [permute(k, size, KEY, "x") for k in range(size)]
        assert sorted(images) == list(range(size))
        assert [permute(k, size, KEY, "x", back=True) for k in images] == list(range(size))


@pytest.mark.parametrize("kind, value", [(k, v) for k, values in VALUES.items() for v in values])
def test_pseudonyms_keep_the_format_and_can_be_turned_back(kind, value):
    text, kinds = pseudonymise(f"see {value}, thanks", KEY)
    new = text[4:-8]
    assert kinds == [kind] and new != value
    assert pseudonymise(new, KEY)[1] == [kind]  # valid again
    assert pseudonymise(text, KEY, back=True)[0] == f"see {value}, thanks"
    assert pseudonymise(value, b"another")[0] != new


def test_equal_values_stay_linked_and_invalid_ones_stay():
    text, kinds = pseudonymise("4263429643439180 and 4263-4296-4343-9180", KEY)
    first, second = text.split(" and ")
    assert first == second.replace("-", "") and luhn_digit(first[:-1]) == first[-1] and len(kinds) == 2
    for plain in ("5543404633219280", "2021-02-30", "300.1.1.1", "666-12-1234", "v1.2.3", "3.14 of 1000000", "the secret: patience"):
        assert pseudonymise(plain, KEY) == (plain, [])
    secret = pseudonymise('token = "00ff00ff00ff00ff"', KEY)[0]
    assert secret != 'token = "00ff00ff00ff00ff"' and int(secret[9:-1], 16) >= 0


def test_words_in_capitals_after_an_iban():
    # Made-up account numbers.
    for values, end in ((["BE68539007547034"], " BIC"), (["AT61 1904 3002 3457 3201"], " EUR"), (["BE68539007547034"] * 2, "")):
        plain = " ".join(values) + end
        text, kinds = pseudonymise(plain, KEY)
        assert kinds == ["iban"] * len(values) and text.endswith(end) and values[0] not in text
        assert pseudonymise(text, KEY, back=True)[0] == plain


def test_dates_stay_in_range():
    for day in range(0, 73049, 5000):
        text = (datetime.date(1900, 1, 1) + datetime.timedelta(day)).isoformat()
        assert 1900 <= datetime.date.fromisoformat(pseudonymise(text, KEY)[0]).year <= 2099


def test_tables_keep_their_rows_and_columns(documents):
    rows = documents([(1, None), (2, ""), (3, "call +1 (755) 555-3798"), (3, "call +1 (755) 555-3798"), (None, "x")])
    found = pseudonymise_texts(rows, KEY).collect()
    assert [(r.doc_id, r.kinds) for r in found] == [(1, {}), (2, {}), (3, {"phone": 1}), (3, {"phone": 1}), (None, {})]
    kept = with_pseudonyms(rows, KEY)
    assert kept.schema == rows.schema and [r.text for r in kept.collect()] == [r.text for r in found]
    assert pseudonymise_texts(documents([]), KEY).count() == 0


def test_a_secret_has_one_pseudonym_however_it_is_written():
    value = "deadbeef01234567"  # made up
    forms = ["token={}", "token: {}", 'token = "{}"', "api_key={}", "'secret': '{}'", "password={}"]
    found = {pseudonymise(form.format(value), KEY)[0].replace(form.split("{}")[0], "").rstrip("\"'") for form in forms}
    assert len(found) == 1 and value not in found
    assert all(int(new, 16) >= 0 and len(new) == 16 for new in found)


@pytest.mark.parametrize("code, national", [("1", "5551234567"), ("7", "9121234567"), ("49", "15112345678"), ("44", "7911123456"), ("380", "441234567")])
def test_a_phone_number_has_one_pseudonym_however_it_is_spaced(code, national):
    """The numbers are made up."""
    forms = [f"+{code}{national}", f"+{code} {national[:3]} {national[3:6]} {national[6:]}", f"+{code}-{national[:3]}-{national[3:6]}-{national[6:]}"]
    found = [pseudonymise(form, KEY) for form in forms]
    digits = {"".join(c for c in text if c.isdigit()) for text, _ in found}
    assert [kinds for _, kinds in found] == [["phone"]] * 3
    assert len(digits) == 1 and digits.pop().startswith(code) and found[0][0] != forms[0]
    assert [pseudonymise(text, KEY, back=True)[0] for text, _ in found] == forms
