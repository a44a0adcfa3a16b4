"""CSV files ingested as they arrive. All rows are made up for the test."""

from estimark.streaming.csv_exports import csv_export_stream, read_ingested

WAVES = [
    {"One.csv": 'storypoint,title,split_mark,id\n3,"a\nb",train,7\n,"x, ""y""",test,\n', "bad.csv": "title,storypoint\nt,1\n"},
    {"one.tsv": "title,storypoint,split_mark\nsame project,1,test\n", "two.csv": "title,storypoint,split_mark\nNA,1,test\n"},
    {"empty.csv": "\n", "open.csv": 'title,storypoint,split_mark\n"t,1,test\n', "Two.x": "title,storypoint,split_mark\n"},
    {"empty2.csv": "\n\n"},
]


def test_files_are_ingested_once_over_restarts(spark, tmp_path, out_dir):
    landing = tmp_path / "landing"
    landing.mkdir()
    for wave in WAVES:
        for name, text in wave.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(landing / name)
        csv_export_stream(spark, str(landing), out_dir, max_files_per_trigger=10).awaitTermination()
    issues, files = read_ingested(spark, out_dir)
    assert sorted((r.project, r.row_ord, r.issue_id, r.title, r.storypoint, r.split_mark) for r in issues.collect()) == [
        ("one", 1, "7", "a\nb", 3.0, "train"),
        ("one", 2, None, 'x, "y"', None, "test"),
        ("two", 1, None, None, 1.0, "test"),
    ]
    assert {r.file_name: r.reason for r in files.collect()} == {
        "One.csv": None, "bad.csv": "missing_column:split_mark", "one.tsv": "same_project", "two.csv": None,
        "empty.csv": "no_header", "open.csv": "quote_without_end", "Two.x": "same_project", "empty2.csv": "no_header",
    }
