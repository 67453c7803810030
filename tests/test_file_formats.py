"""The users file as CSV and the corpus as JSON Lines."""

from feelstream.operators.classifier import fit_classifier, score, training_rows
from feelstream.sources.tables import read_corpus, read_user_profiles


def test_users_csv_binds_columns_by_position(spark, tmp_path):
    file = tmp_path / "users.csv"
    # Made-up profiles: a renamed header, a short line and a long one.
    file.write_text(
        "id,Name,Email,Gender,Birthday,Location,Phone,Registration_date\n"
        '1,"Doe, Ann",ann@example.org,female,1990-01-02,Oslo,555,2020-01-01\n'
        "2,Bo\n"
        "3,Cy,c@example.org,male,1980-05-06,Rome,556,2021-02-03,more,fields\n"
    )
    rows = {r.User_id: tuple(r) for r in read_user_profiles(spark, str(file), fmt="csv").collect()}
    assert rows == {
        "1": ("1", "Doe, Ann", "ann@example.org", "female", "1990-01-02", "Oslo", "555", "2020-01-01"),
        "2": ("2", "Bo", None, None, None, None, None, None),
        "3": ("3", "Cy", "c@example.org", "male", "1980-05-06", "Rome", "556", "2021-02-03"),
    }


def test_users_csv_keeps_every_text(spark, tmp_path):
    # Made-up names with everything that a comma-separated file has a meaning for.
    names = ['a "b" c', '"', "x,y", "line\nbreak", "line\r\nbreak", " blanks ", "", None, "\\", '\\"', "😀 é", "#no comment", "null"]
    lines = ["id,name,mail"]
    for i, name in enumerate(names):
        lines.append(f"{i}," if name is None else f'{i},"{name.replace(chr(34), chr(34) * 2)}"')
    (tmp_path / "users.csv").write_bytes("\n".join(lines).encode())
    rows = read_user_profiles(spark, str(tmp_path / "users.csv"), fmt="csv").collect()
    assert {int(r.User_id): r.Name for r in rows} == dict(enumerate(names))


def test_json_lines_corpus_without_the_top_labels_gives_six_probabilities(spark, tmp_path):
    file = tmp_path / "corpus.jsonl"
    # Made-up posts.
    file.write_text(
        '{"text": "so gloomy today", "label": 0}\n{"label": 1, "text": "happy news", "more": [1]}\n'
        '{"text": "dear friend", "label": 2}\n{"text": null, "label": 1}\n{"text": "no label"}\n'
    )
    corpus = read_corpus(spark, str(file), fmt="json")
    assert corpus.count() == 5
    model = fit_classifier(training_rows(corpus))
    scored = score(model, corpus.where("label = 0")).first()
    assert scored.emotion == "sadness" and len(scored.probability) == 6
