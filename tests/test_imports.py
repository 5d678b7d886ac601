"""Tests for ingesting raw files into input tables. All files are synthetic."""

import json
from datetime import date

import pytest

from jetsieve.operators.normalization import build_lemma_table
from jetsieve.plans import friends, imports, points
from jetsieve.sources.text_lines import read_numbered_lines
from jetsieve.sources.versions import read_published_table
from tests.support import assert_rows, read_rows, session_setting


def write_text_file(path, lines) -> str:
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, many_partitions):
    lines = ["" if n % 7 == 0 else f"line {n}\r" for n in range(600)]
    write_text_file(tmp_path / "b.txt", lines[100:])
    write_text_file(tmp_path / "a.txt", lines[:100])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert_rows(read_numbered_lines(spark, str(tmp_path)), enumerate(lines, 1))


def test_friend_list_batches_refresh_store_incrementally(spark, tmp_path, output_dir):
    data_dir = str(tmp_path / "tables")
    for day, lines in [
        ("2024-01-01", ["1\t2,3", "2\t"]),
        ("2024-01-02", ["9\t2,4", "8\t2,4"]),
    ]:
        lines_df = imports.import_friend_lists(
            spark, write_text_file(tmp_path / day, lines), data_dir, day
        )
        refreshed = friends.refresh_recommendations(spark, data_dir, output_dir)
    assert_rows(
        lines_df.where("line_no > 2"),
        [(3, "9\t2,4", date(2024, 1, 2)), (4, "8\t2,4", date(2024, 1, 2))],
    )
    assert_rows(
        refreshed,
        [(2, 1, 4, 2, None), (2, 2, 3, 1, 1), (3, 1, 2, 1, 1), (4, 1, 2, 2, None)],
    )


def test_imports_review_texts_with_unnamed_index_column(spark, tmp_path, output_dir):
    records = [
        ",rating,header,content,airline,recommended\r",
        '0,NA,h,"b, ""c""",alpha,yes\r',
        "0,3,,a,beta,no\r",
    ]
    texts = imports.import_review_texts(
        spark, write_text_file(tmp_path / "reviews.csv", records), output_dir
    )
    assert_rows(
        texts,
        [(1, 3, None, "a", "beta", "no"), (2, None, "h", 'b, "c"', "alpha", "yes")],
    )


@pytest.mark.parametrize(("has_grammar", "lemma"), [(True, "good"), (False, "better")])
def test_imports_lexicon_from_word_lists(
    spark, tmp_path, output_dir, has_grammar, lemma
):
    dictionary_path = write_text_file(
        tmp_path / "words", ["the", "better\r", "seat", "", "seat"]
    )
    stopwords_path = write_text_file(tmp_path / "stopwords", ["the", "didn't"])
    grammar_path = write_text_file(
        tmp_path / "grammar.csv",
        ["word,tag,lemma", "better,JJR,good", "seats,NNS,seat", "seat,NN,"],
    )
    lexicon = imports.import_lexicon(
        spark,
        dictionary_path,
        stopwords_path,
        output_dir,
        grammar_path if has_grammar else None,
    )
    assert_rows(build_lemma_table(lexicon), [("better", lemma), ("seat", "seat")])


def write_fetch_list(pages_dir, fetches) -> str:
    common_fields = {"airline": "alpha", "fetched_at": "2024-01-02 03:04:05.000006"}
    entries = [
        {"page_id": page_id, "url": url, "file_name": name} | common_fields
        for page_id, url, name in fetches
    ]
    write_text_file(pages_dir / "fetches.jsonl", map(json.dumps, entries))
    return str(pages_dir)


def test_page_import_preserves_html_and_distinguishes_empty_from_missing(
    spark, tmp_path, output_dir
):
    pages_dir = tmp_path / "saved pages"
    html = "\ufeff<p>é\r\n</p>\r"
    (pages_dir / "sub").mkdir(parents=True)
    (pages_dir / "sub" / "_one.html").write_bytes(html.encode())
    (pages_dir / "empty.html").touch()
    fetches = [
        (1, "b/page/07/?x=/page/3/", "sub/_one.html"),
        (2, "a/PAGE/2/", "empty.html"),
        (3, "c?", "gone.html"),
    ]
    pages = imports.import_pages_from_files(
        spark, write_fetch_list(pages_dir, fetches * 2), output_dir
    )
    expected = [(1, html, 7, "b"), (2, "", 1, "a/PAGE/2/"), (3, None, 1, "c")]
    assert_rows(pages.select("page_id", "html", "page_no", "airline_url"), expected)
    assert read_rows(output_dir, "airlines") == [
        {"airline": "alpha", "url": "a/PAGE/2/"}
    ]


def test_page_import_rejects_path_traversal(spark, tmp_path, output_dir):
    with pytest.raises(Exception, match="outside its folder"):
        imports.import_pages_from_files(
            spark, write_fetch_list(tmp_path, [(1, "a", "../other")]), output_dir
        )


@pytest.mark.parametrize("line_end", ["", "\r"])
def test_tokenized_import_preserves_text(spark, tmp_path, output_dir, line_end):
    header = ",header,content,rating,recommended,token_review,token_header"
    records = [header, '7,NA," b\\\r\nb ""a"" b ",3,yes,[1],"[3, 1]"', "8,,,,,[],[]"]
    path = write_text_file(
        tmp_path / "tokens.csv", [record + line_end for record in records]
    )
    expected = [
        ("two_field", 7, "NA", ' b\\\r\nb "a" b ', 3, "yes", [1], [3, 1], 5),
        ("two_field", 8, None, None, None, None, [], [], 5),
    ]
    assert_rows(imports.import_tokenized_from_files(spark, path, output_dir), expected)
    vocabulary = [
        ("<unk>", 0, 0),
        ("b", 1, 2),
        ("a", 2, 1),
        ("b\\", 3, 1),
        ("na", 4, 1),
    ]
    assert_rows(read_published_table(spark, output_dir, "vocabulary"), vocabulary)


def test_tokenized_import_rejects_unknown_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="does not hold tokenised reviews"):
        imports.import_tokenized_from_files(
            spark, write_text_file(tmp_path / "other.csv", ["a,b", "1,2"])
        )
