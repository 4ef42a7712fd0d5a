"""Secrets by name and literal.  All credentials, names and settings here are made up."""

from __future__ import annotations

import pytest

from latchart.llm.secret_scan import literal_spans, name_score, secret_spans

SECRET = "t9Q!x7#mK2$wP4"


def literals(text: str) -> list[str]:
    return [text[a:b] for _, a, b in sorted(literal_spans(text), key=lambda x: x[1])]


@pytest.mark.parametrize("text", [
    f'password = "{SECRET}"', f"db_pwd: str = '{SECRET}'", f'const password: string = "{SECRET}"', f'token: Optional[str] = "{SECRET}"',
    f'"apiKey": "{SECRET}",', f"<password>{SECRET}</password>", f"api-key: {SECRET.replace('#', '_')}", f"  AUTH_TOKEN => '{SECRET}'",
    f'login = {{"user": "ann", "passwd": "{SECRET}"}}', f'blob = "{SECRET}"\nlogin_secret = blob', f'login_secret = blob\nblob = "{SECRET}"',
    f'a = b\nb = c\nsecretKey = a\nc = "{SECRET}"', f"connection: password={SECRET.replace('#', '_')}", f'it\'s = 1; dbpassword := "{SECRET}"',
])
def test_secrets_are_found_in_many_notations(text):
    assert literals(text) == [SECRET if SECRET in text else SECRET.replace("#", "_")]


def test_escaped_and_joined_strings_are_read_whole():
    assert literals(r'password = "x7\"mK2$wP4\\"') == [r"x7\"mK2$wP4\\"]
    assert literals('secret = "t9Q!x7" +\n  "#mK2$wP4"') == literals('secret = "t9Q!x7" "#mK2$wP4"') == ["t9Q!x7", "#mK2$wP4"]


@pytest.mark.parametrize("text", [
    'author: "Jonathan Fitzgerald Smith"', 'tokenizer = "bert-base-multilingual-cased"', 'password = getpass("Enter the 1st password")', 'token = os.environ["API_TOKEN_2"]',
    'password_hint: "Please enter your password"', "The secret: extraordinary patience", f'if password == "{SECRET}":', "secret = secret\nsecret = secret", "password =", "token:", "",
])
def test_harmless_texts_have_no_literals(text):
    assert literals(text) == []


def test_names_count_by_whole_parts():
    assert all(map(name_score, ("dbPassword", "API_KEY", "x-auth-token", "accessKey", "myToken2", "DB_PWD")))
    assert not any(map(name_score, ("author", "tokenizer", "secretary", "keyboard", "authority", "monkey")))


def test_long_texts_are_scanned_in_linear_time():
    text = 'secret = a\na = "' + "\\" * 200_000 + "\n" + "x = y + z : " * 20_000 + "'" * 100_000 + f'\npassword = "{SECRET}"'
    assert secret_spans(text)[-1][0] == "literal"
