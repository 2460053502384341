"""Bank account numbers in running text."""

from retailstar.llm import pii
from tests.llm.test_operators import frame


def test_account_numbers_before_other_words(spark):
    # The usual example numbers, not anybody's accounts.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    after = ["", " Bank", " BIC", " 2024", ", A", " ABCD 1234"]
    rows = pii.find_personal_data(frame(spark, [f"iban {n}{a}" for n in numbers for a in after])).collect()
    assert {r.doc_id: [s.value for s in r.iban] for r in rows} == {k: [numbers[(k - 1) // 6]] for k in range(1, 31)}
