"""Log-file audit and backfill on built files."""

from loglens.operators import files
from loglens.operators.records import parse_lines

LINE = '10.0.0.{i} - - [0{d}/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "t" {i}'


def test_audit(spark):
    rows = [("/logs/h/a.log", LINE.format(i=1, d=1)), ("/logs/h/a.log", LINE.format(i=2, d=3)),
            ("/logs/h/a.log", LINE.format(i=2, d=3)), ("/logs/h/a.log", ""), ("/logs/h/a.log", "junk"),
            ("/logs/h/a.log.1", LINE.format(i=1, d=1)), ("/logs/h/a.log.1", LINE.format(i=1, d=1)),
            ("/logs/h/a.log.1", LINE.format(i=9, d=2)), ("/logs/h/b.log.1", LINE.format(i=1, d=1))]
    df = parse_lines(spark.createDataFrame(rows, "source_file string, line string"))
    got = {r.source_file: r for r in files.log_file_audit(df).collect()}
    a = got["/logs/h/a.log"]
    assert (a.lines, a.valid, a.empty, a.repeated, a.rotated_copy, a.copied) == (5, 3, 1, 1, False, 0)
    assert (a.first_time.day, a.last_time.day) == (1, 3)
    r = got["/logs/h/a.log.1"]
    assert (r.lines, r.repeated, r.rotated_copy, r.copied) == (3, 1, True, 2)
    assert got["/logs/h/b.log.1"].copied == 0


def test_backfill_counts_every_line(spark, sf001):
    from loglens.plans import files as file_jobs
    out = file_jobs.log_backfill(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").count()
    total = sum(r.requests for r in out.where("result = 'country'").collect())
    assert total == lines


def test_rerun_replaces_published_tables(spark, sf001, tmp_path):
    from loglens.plans import files as file_jobs
    from loglens.sources.tables import read_published

    api_out, country_out = str(tmp_path / "api"), str(tmp_path / "country")
    for _ in range(2):
        file_jobs.log_backfill(spark, sf001, api_out, country_out).collect()
    assert sorted(p.name for p in (tmp_path / "api").iterdir()) == ["version=1", "version=2"]
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").count()
    assert read_published(spark, country_out).groupBy().sum("number_of_requests").first()[0] == lines
    assert read_published(spark, api_out).count() == spark.read.parquet(api_out + "/version=1").count()


def test_quarantine_outputs_split_the_input(spark, sf001, tmp_path):
    from loglens.plans import ingest
    from loglens.sources.tables import read_published

    bad = ingest.ingest_quarantine(spark, sf001, str(tmp_path / "checked")).count()
    checked = read_published(spark, str(tmp_path / "checked"))
    assert checked.count() == spark.read.parquet(f"{sf001}/ingest_records.parquet").count()
    assert checked.where("NOT accepted").count() == checked.where("reason IS NOT NULL").count() == bad > 0
    assert checked.where("accepted AND (value IS NOT NULL OR NOT is_valid)").count() == 0


def test_log_files_by_glob(spark, sf001, tmp_path):
    import gzip

    from loglens.plans import files as file_jobs
    from loglens.sources.logfiles import read_log_files

    # Made-up rotated log files: one plain, one gzip-compressed.
    base = LINE.format(i=1, d=1)
    folder = tmp_path / "logs" / "web-1"
    folder.mkdir(parents=True)
    (folder / "access-0.log").write_text("\n".join([base, base, "junk"]) + "\n")
    with gzip.open(folder / "access-1.log.gz", "wt") as fh:
        fh.write(LINE.format(i=2, d=2) + "\n")
    glob = str(tmp_path / "logs" / "*" / "*.log*")
    lines = read_log_files(spark, glob)
    assert sorted(r.line for r in lines.collect()) == sorted([base, base, "junk", LINE.format(i=2, d=2)])
    assert {r.source_file.rsplit("/", 1)[1] for r in lines.collect()} == {"access-0.log", "access-1.log.gz"}
    out = {(r.result, r.key): r for r in file_jobs.log_backfill_files(spark, glob, sf001).collect()}
    assert out[("api", "GET /a")].avg == 4 / 3 and out[("api", None)].avg is None
    assert sum(r.requests for (kind, _), r in out.items() if kind == "country") == 4
