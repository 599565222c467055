import pytest

from murmur.plans import terms
from oracle import assert_same, duck

CASES = [
    (terms.normalized_corpus, terms.NORMALIZED_CORPUS_SQL),
    (terms.term_frequencies, terms.TERM_FREQUENCIES_SQL),
    (terms.term_trends_monthly, terms.TERM_TRENDS_MONTHLY_SQL),
    (terms.term_collocations, terms.TERM_COLLOCATIONS_SQL),
    (terms.top_terms, terms.TOP_TERMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_root", "odd_root"])
def test_term_report_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql, digits=4)
