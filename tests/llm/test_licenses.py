import random
import re

from tests.llm.corpora import (
    collect_by_doc_id,
    lower_ascii,
    create_documents_from_texts,
    make_edge_case_texts,
    generate_text,
    shingle_set,
    write_documents,
)
from tillroll.llm import queries
from tillroll.llm.license_templates import TEMPLATES, Template
from tillroll.llm.licenses import scan_licenses


def split_license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def test_filtered_scan_matches_all_pairs_comparison(spark):
    rng = random.Random(1)

    def generate_skewed_text(num_words: int) -> str:
        return " ".join(rng.choices("abcdef", weights=[8, 5, 3, 2, 1, 1], k=num_words))

    templates = [
        Template(f"t{i}", f"t{i}", generate_skewed_text(rng.randint(4, 14)))
        for i in range(25)
    ]
    texts = [generate_skewed_text(rng.randint(0, 120)) for _ in range(80)]
    stride = max(len(template.text.split()) for template in templates) - 1
    result = collect_by_doc_id(
        scan_licenses(
            create_documents_from_texts(spark, texts), templates, threshold=0.7
        )
    )
    for doc_id, text in enumerate(texts):
        words, expected = text.split(), []
        for start in range(0, len(words) - 1, stride):
            block_bigrams = shingle_set(words[start : start + 2 * stride + 1], 2)
            for label, _, notice in templates:
                notice_bigrams = shingle_set(notice.split(), 2)
                if 10 * len(notice_bigrams & block_bigrams) >= 7 * len(notice_bigrams):
                    expected.append(
                        (
                            start,
                            label,
                            len(notice_bigrams & block_bigrams) / len(notice_bigrams),
                        )
                    )
        assert list(map(tuple, result[doc_id].notices)) == sorted(expected)
    assert sum(len(row.notices) for row in result.values()) > 100


def test_each_notice_matches_only_its_own_label_at_any_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(0, 64, 3)]
    texts = [
        f"{generate_text(offset, 1)}\n# {template.text.upper()}\n{generate_text(70, 2)}"
        for template, offset in cases
    ]
    result = collect_by_doc_id(scan_licenses(create_documents_from_texts(spark, texts)))
    for doc_id, (template, _) in enumerate(cases):
        assert {notice.label for notice in result[doc_id].notices} == {template.label}
        assert max(notice.containment for notice in result[doc_id].notices) == 1


def test_query_phrase_counts_match_brute_force(spark, tmp_path):
    texts = make_edge_case_texts() + [
        "MIT",
        "License",
        "mit_license MIT-LICENSE",
        "admit license",
        "mit licenseé",
        "mit mit",
    ]
    texts += [
        "x General\nPublic  License; Apache License, mit license",
        f"{make_edge_case_texts()[-1]} apache license",
    ]
    result = collect_by_doc_id(
        queries.license_scan(spark, write_documents(tmp_path, list(enumerate(texts))))
    )
    phrases = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    for doc_id, text in enumerate(texts):
        words = split_license_words(text)
        matches = {
            i: label
            for i in range(len(words))
            for p, label in phrases.items()
            if tuple(words[i : i + len(p)]) == p
        }
        labels = ",".join(sorted(set(matches.values())))
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
            labels,
        )
        assert result[doc_id][1:] == (*expected, 0.5 if matches else 0.0)


def test_combines_notice_and_phrase_labels(spark, tmp_path):
    rows = [
        (1, "Licensed under the GNU Lesser General Public License."),
        (2, "Licensed under CC BY-NC 4.0."),
    ]
    result = collect_by_doc_id(
        queries.license_scan(spark, write_documents(tmp_path, rows))
    )
    assert [result[doc_id][-3:] for doc_id in (1, 2)] == [
        ("gpl", "gpl,lgpl", 1.0),
        ("", "cc-by-nc", 1.0),
    ]
