from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    apply_random_edits,
    generate_text,
    write_text_tables,
)

# These URLs and all test data below are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "://ORG/",
    "https://example.org",
    "https://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/1#top",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://a.example.org/en/12?u=http://b.com/de/",
    "http://example.org:80/es/",
    "http://ÉXAMPLE.com/de/\nx",
    "http://example.org.evil.net/es/",
    "http://shop.net/x.com/de/",
    "http://telecom/fr/",
]


@pytest.fixture(scope="session")
def odd_text_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng = Random(0)
    labelled = [
        (generate_text(rng, 120, language), language) for language in [*SYLLABLES] * 8
    ]
    base_text = labelled[0][0]
    benchmark_text = generate_text(rng, 30)
    duplicates = [
        base_text,
        base_text.upper(),
        apply_random_edits(rng, base_text, 1),
        f"{labelled[1][0][:300]} {benchmark_text}",
    ]
    edge_cases = [*EDGE_CASE_TEXTS, *duplicates, generate_text(rng, 60_000)]
    texts = labelled + [(text, rng.choice(["aa", None])) for text in edge_cases]
    label_values = [0, 1, 1, None]
    return write_text_tables(
        tmp_path_factory.mktemp("odd_texts"),
        documents=[
            {"doc_id": i - 3, "text": text, "lang": language}
            for i, (text, language) in enumerate(texts)
        ],
        labels=[
            {
                "doc_id": doc_id,
                "quality": rng.choice(label_values),
                "toxic": rng.choice(label_values),
            }
            for doc_id in range(60)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}] * 2
        + [{"item_id": 2}, {"text": "..."}],
        pages=[
            {
                "page_id": 9 - i,
                "url": url,
                "html": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            }
            for i, url in enumerate(EDGE_CASE_URLS)
        ],
    )


@pytest.fixture(scope="session")
def empty_text_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_text_tables(tmp_path_factory.mktemp("no_texts"))
