"""Token counts and length reports match a plain Python reference implementation."""

import statistics

from longfolio.operators.dictionary import DEFAULT_DICTIONARY
from longfolio.operators.selection_reports import funnel
from longfolio.queries import lengths, selection, tokens
from tests.brute_force import (
    figures,
    group_rows,
    joined,
    longest,
    recognised,
    iter_sections,
    untagged,
)
from tests.helpers import assert_same_rows

FIELDS = {"summary": "abstract_text", "text": "article_text"}


def expected_report(corpus, ids, summaries, texts):
    ids = [article_id for article_id in ids if article_id is not None]
    lines = [("Total entries:", len(ids)), ("Distinct article_ids:", len(set(ids)))]
    for title, count_tokens in (("LED:", corpus.led), ("Pegasus-X", corpus.px)):
        for field, values in (("Summary", summaries), ("Text", texts)):
            stats = zip(
                ("Avg", "Median", "Min", "Max"),
                figures([count_tokens(v) for v in values]),
            )
            lines += [
                (f"{title} {name} {field} Tokens:", value) for name, value in stats
            ]
    return lines


def expected_papers_report(corpus):
    papers = corpus.rows("papers")
    texts = (
        [untagged(paper[column]) for paper in papers] for column in FIELDS.values()
    )
    return expected_report(corpus, [paper["article_id"] for paper in papers], *texts)


def format_report_lines(report):
    return [f"{label}{'null' if value is None else value}" for label, value in report]


def assert_report_matches(result, report_path, expected):
    assert_same_rows(
        result, [(number, *line) for number, line in enumerate(expected, start=1)]
    )
    assert report_path.read_text().split("\n") == [*format_report_lines(expected), ""]


def test_token_counts_per_paper(spark, corpus):
    for query, count_tokens in (
        (tokens.bpe_token_counts, corpus.led),
        (tokens.unigram_token_counts, corpus.px),
    ):
        expected = [
            (
                p["line_id"],
                count_tokens(joined(p["article_text"])),
                count_tokens(joined(p["abstract_text"])),
            )
            for p in corpus.rows("papers")
        ]
        assert_same_rows(query(spark, corpus.folder), expected)


def test_corpus_report(spark, corpus, tmp_path):
    result = lengths.corpus_report(spark, corpus.folder, tmp_path)
    report_path = tmp_path / "analysis/analysis_corpus_papers.txt"
    assert_report_matches(result, report_path, expected_papers_report(corpus))


def test_report_lines(spark, awkward):
    expected = enumerate(format_report_lines(expected_papers_report(awkward)), start=1)
    assert_same_rows(lengths.report_lines(spark, awkward.folder), expected)


def test_flat_corpus_report(spark, corpus, tmp_path):
    flat_papers = corpus.rows("flat_papers")
    texts = (
        [row[column] or "" for row in flat_papers]
        for column in ("summary_text", "body_text")
    )
    assert_report_matches(
        lengths.flat_corpus_report(spark, corpus.folder, tmp_path),
        tmp_path / "analysis/analysis_flat_flat_papers.txt",
        expected_report(corpus, [row["article_id"] for row in flat_papers], *texts),
    )


def test_split_token_report(spark, corpus):
    expected = [
        (
            split,
            name,
            field,
            len(papers),
            *figures([count_tokens(untagged(p[column])) for p in papers]),
        )
        for split, papers in group_rows(corpus.rows("papers"), "orig_split").items()
        for name, count_tokens in corpus.counters.items()
        for field, column in FIELDS.items()
    ]
    assert_same_rows(lengths.split_token_report(spark, corpus.folder), expected)


def test_section_token_stats(spark, corpus):
    counts = {}
    for paper in corpus.rows("papers"):
        for _, sentences, section_class in iter_sections(paper, corpus.keywords):
            counts.setdefault(section_class or "none", []).append(
                corpus.led(joined(sentences))
            )
    expected = [
        (name, len(c), sum(c), statistics.median(c), max(c))
        for name, c in counts.items()
    ]
    assert_same_rows(lengths.section_token_stats(spark, corpus.folder), expected)


def test_tag_token_overhead(spark, corpus):
    expected = []
    for split, papers in group_rows(corpus.rows("papers"), "orig_split").items():
        for name, count_tokens in corpus.counters.items():
            tagged, stripped = (
                sum(count_tokens(to_text(p["abstract_text"])) for p in papers)
                for to_text in (joined, untagged)
            )
            expected.append(
                (split, name, tagged, stripped, (tagged - stripped) / tagged)
            )
    assert_same_rows(lengths.tag_token_overhead(spark, corpus.folder), expected)


def test_summary_length_ratio(spark, corpus):
    expected = []
    for split, papers in group_rows(corpus.rows("papers"), "orig_split").items():
        texts = (
            (untagged(p["article_text"]), untagged(p["abstract_text"])) for p in papers
        )
        non_empty = ((body, summary) for body, summary in texts if body and summary)
        ratios = [corpus.led(body) / corpus.led(summary) for body, summary in non_empty]
        expected.append(
            (split, len(ratios), *figures(ratios)[:2], sum(r <= 1 for r in ratios))
        )
    assert_same_rows(lengths.summary_length_ratio(spark, corpus.folder), expected)


def test_document_token_report(spark, corpus):
    expected = []
    for lang, documents in group_rows(corpus.rows("documents"), "lang").items():
        for name, count_tokens in corpus.counters.items():
            counts = [count_tokens(document["text"] or "") for document in documents]
            n_over_budget = sum(tokens > 16_384 for tokens in counts)
            expected.append((lang, name, len(counts), *figures(counts), n_over_budget))
    assert_same_rows(lengths.document_token_report(spark, corpus.folder), expected)


def test_selection_funnel(spark, corpus):
    by_stage = {"input": corpus.counted, "pooled": corpus.pooled}
    by_stage["led_budget"] = [
        p for p in by_stage["pooled"] if p["led_tokens"] <= 16_384
    ]
    by_stage["px_budget"] = [
        p for p in by_stage["led_budget"] if p["px_tokens"] <= 16_384
    ]
    by_stage["heading"] = [
        p
        for p in by_stage["px_budget"]
        if recognised(p["section_names"], corpus.keywords)
    ]
    by_stage["longest"] = longest(by_stage["heading"], 5_000)
    expected = [
        (
            number,
            stage,
            len(rows),
            sum(p["led_tokens"] for p in rows),
            sum(p["px_tokens"] for p in rows),
        )
        for number, (stage, rows) in enumerate(by_stage.items(), start=1)
    ]
    assert_same_rows(selection.selection_funnel(spark, corpus.folder), expected)


def test_funnel_handles_length_ties_at_top_k_cutoff(spark):
    counts = [(9, 1)] * 2 + [(8, 5)] * 4 + [(8, 2), (1, 9)]
    papers = spark.createDataFrame(
        [("val", ["aim"], *pair) for pair in counts],
        "orig_split string, section_names array<string>, led_tokens bigint, px_tokens bigint",
    )
    last_stage = funnel(papers, DEFAULT_DICTIONARY, k=3).filter("stage = 'longest'")
    assert_same_rows(last_stage, [(6, "longest", 3, 26, 7)])
