"""WARC archives of web pages: writing them, and reading them whatever the pages contain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quakeset.session import materialize

#: What every record starts with, and the line end that stands before it but for the first.
MAGIC = "WARC/1."
BOUNDARY = "\n" + MAGIC
#: Ends a header, and a record.
BLANK = "\r\n\r\n"
#: Payloads of at least so many bytes are stored once.
MIN_SHARED = 1000
#: Stands before the encoded id of a page in the id of its record.
ID_PREFIX = "urn:page:"
PLACE = ["file", "block", "place"]


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html", min_shared: int = MIN_SHARED, compression: str = "gzip") -> None:
    """Write one WARC record per page, as files of a new folder.

    Of pages with equal payloads of at least ``min_shared`` bytes, the one with
    the largest id is stored as a response, and the others as revisits that refer to
    it; rows that repeat it are responses too.  A null payload counts as empty; a
    null id or address leaves its part of the header out; control characters and
    blanks in addresses are left out, as browsers do.  An empty table gives
    archives without records; other columns are ignored.

    Tasks write a file each, compressed as a whole; with the compression
    ``none`` several tasks can read one file.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "sha1": F.sha1("payload"), "md5": F.md5("payload")})
    # two digests, as there are known texts that share a SHA-1; a hot group is one row here
    shared = materialize(rows.where(F.col("size") >= min_shared).groupBy("sha1", "md5")
                         .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-pages")
    placed = rows.join(shared, ["sha1", "md5"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    def line(name: str, value: Column | str) -> Column:
        """A header line, or nothing where the value is null."""
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    def record_id(c: str) -> Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.url_encode(F.col(c).cast("string")), F.lit("")), F.lit(">"))

    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.col("size").cast("string"), F.lit(BLANK))
    content = F.concat(answer, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    header = [line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              line("WARC-Record-ID", record_id("id")),
              line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "")),
              line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
              line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
              line("WARC-Refers-To", F.when(revisit, record_id("first"))),
              line("Content-Type", "application/http; msgtype=response"),
              line("Content-Length", F.octet_length("content").cast("string"))]
    record = F.concat(F.lit(f"{MAGIC}1\r\n"), *(F.coalesce(c, F.lit("")) for c in header), F.lit("\r\n"), F.col("content"))
    placed.withColumn("content", content).select(record.alias("value")).write.option("lineSep", BLANK).option(
        "compression", compression).text(path)


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, null where there is none."""
    return F.nullif(F.trim(F.regexp_extract(header, rf"(?im)^{name}:([^\r\n]*)", 1)), F.lit(""))


def _running(rows: DataFrame, value: Column, total: Callable[[Column], Column], current: bool) -> DataFrame:
    """Add ``before``: a total over all pieces of a file up to each one, itself included if ``current``.

    Sums up the pieces of each block of a file, and then the few blocks, so that
    no task has to hold a file.
    """
    rows = rows.withColumn("value", value)
    inside = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file", "block").agg(total("value").alias("all")).select(
        "file", "block", total("all").over(earlier).alias("earlier"))
    both = F.array_compact(F.array("earlier", "inside"))
    return rows.withColumn("inside", total("value").over(inside)).join(blocks, ["file", "block"]).withColumn(
        "before", F.aggregate(both, F.lit(0).cast("long"), lambda a, b: a + b) if total is F.sum else F.array_max(both)
    ).drop("value", "inside", "earlier")


def _reached(candidates: DataFrame) -> DataFrame:
    """``file, run, entry``: the runs of candidates that the chain from the start of each file enters, and where.

    In a run every candidate is the successor of the one before, so a chain that
    enters it goes on to its end.  Pointers from run to run are joined with
    themselves, which doubles their reach each time.
    """
    exits = candidates.groupBy("file", "run").agg(F.max_by("next", "begin").alias("begin"))
    jumps = materialize(exits.join(candidates.select("file", "begin", F.col("run").alias("to")), ["file", "begin"])
                        .select("file", "run", "to", "begin"), "jumps")
    reached = materialize(candidates.where(F.col("begin") == len(MAGIC)).select("file", "run", F.col("begin").alias("entry")), "runs")
    while True:
        further = materialize(reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"),
                                                                          F.col("begin").alias("entry")), "runs")
        if further.isEmpty():
            return reached
        reached = materialize(reached.unionByName(further), "runs")
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("onto"), F.col("begin").alias("at"))
        jumps = materialize(jumps.join(onward, ["file", "to"]).select("file", "run", F.col("onto").alias("to"),
                                                                      F.col("at").alias("begin")), "jumps")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files of a folder: ``file, header, payload, complete``.

    ``header`` starts with the last part of the version number, ``payload`` is the content,
    for HTTP messages without their header, and ``complete`` is false for a record that its
    file cuts short.  An empty folder or file gives no rows, and neither does
    what follows damage in a file, as it can't be told from text in a payload.

    Files are split wherever a record might start, in ranges by many tasks.  Pages can hold
    such text themselves, so each candidate names the place of its successor, and only those
    that the chain from the start of the file reaches are records.  What was cut by text in a
    payload is joined again; all other records stay where they were read.
    """
    pieces = spark.read.option("lineSep", BOUNDARY).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    pieces = materialize(pieces, "warc-pieces")
    sized = pieces.select(*PLACE, F.octet_length("value").cast("long").alias("size"),
                          F.substring_index("value", BLANK, 1).alias("header"))
    length = header_field(F.col("header"), "Content-Length").try_cast("long")
    placed = _running(sized.select(*PLACE, "size", F.octet_length("header").alias("head"), length.alias("length"),
                                   F.col("header").startswith(MAGIC).alias("opens")),
                      F.col("size") + len(BOUNDARY), F.sum, current=False)
    # the first piece of a file still has its magic; the others start behind it
    first = F.col("before") == 0
    content = F.col("head") + len(BLANK) + F.col("length")
    placed = placed.select(
        *PLACE, (F.col("before") + F.when(first, len(MAGIC)).otherwise(0)).alias("begin"),
        (F.col("before") + F.col("size")).alias("end"), (F.col("size") < content).alias("cut"),
        F.when(~first | F.col("opens"), F.col("before") + content + len(BLANK) + len(MAGIC)).alias("next"))
    order = Window.partitionBy("file", "block").orderBy("place")
    starts = F.when(F.lag("next").over(order).eqNullSafe(F.col("begin")), None).otherwise(F.col("begin"))
    candidates = materialize(placed.withColumn("starts", starts).withColumn("run", F.max("starts").over(order)).drop("starts"),
                             "warc-candidates")

    entered = candidates.join(_reached(candidates), ["file", "run"], "left")
    real = F.coalesce((F.col("begin") >= F.col("entry")) & F.col("next").isNotNull(), F.lit(False))
    owned = _running(entered.withColumn("real", real), F.when(F.col("real"), F.struct("begin", "next")), F.max, current=True)
    odd = materialize(owned.where("cut or not real").select(*PLACE, "begin", "before"), "warc-odd")
    # of a record that goes on beyond its file only the first piece is certain
    ends = candidates.groupBy("file").agg(F.max("end").alias("end"))
    inside = (F.col("begin") == F.col("before.begin")) | (
        (F.col("begin") < F.col("before.next")) & (F.col("before.next") <= F.col("end") + len(MAGIC)))
    inner = odd.join(ends, "file").where(inside).select(*PLACE, "begin", F.col("before.begin").alias("owner"))

    whole = pieces.join(odd, PLACE, "left_anti").select("file", "value")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("begin", "value"))), lambda p: p["value"])
    mended = pieces.join(inner, PLACE).groupBy("file", "owner").agg(F.array_join(parts, BOUNDARY).alias("value"))
    return _parsed(whole.unionByName(mended.drop("owner")))


def _parsed(records: DataFrame) -> DataFrame:
    """Split whole records into header and payload."""
    header = F.substring_index("value", BLANK, 1)
    rows = records.select("file", "value", header.alias("header"), (F.octet_length(header) + len(BLANK)).alias("head"))
    length = header_field(F.col("header"), "Content-Length").cast("long")
    block = F.substr(F.col("value").cast("binary"), F.col("head") + 1, F.least("length", F.octet_length("value")).cast("int"))
    rows = rows.withColumn("length", length).withColumn("content", block)
    http = F.coalesce(header_field(F.col("header"), "Content-Type").startswith("application/http"), F.lit(False))
    skip = F.when(http, F.octet_length(F.substring_index(F.col("content").cast("string"), BLANK, 1)) + len(BLANK)).otherwise(0)
    return rows.select("file", F.regexp_replace("header", "^WARC/1[.]", "").alias("header"), F.substr("content", skip + 1, F.octet_length("content")).alias("payload"),
                       (F.octet_length("content") == F.col("length")).alias("complete"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives of a folder say of every page: one row per response or revisit.

    Returns ``page_id`` (text), ``payload_bytes`` and ``payload_digest`` of the full payload, for a
    revisit those of the response with its digest, ``record_type`` and ``refers_to``, the id
    of the page that a revisit refers to.
    """
    def page(name: str) -> Column:
        return F.nullif(F.url_decode(F.regexp_extract(header_field(F.col("header"), name), f"<{ID_PREFIX}([^>]*)>", 1)), F.lit(""))

    stated = F.regexp_replace(header_field(F.col("header"), "WARC-Payload-Digest"), "^sha1:", "")
    rows = materialize(read_records(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), header_field(F.col("header"), "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), F.octet_length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("sha1"), stated.alias("stated")), "warc-pages")
    responses = rows.where("record_type = 'response'")
    known = responses.groupBy(F.col("sha1").alias("stated")).agg(F.max("bytes").alias("full"))
    revisits = rows.where("record_type = 'revisit'").join(known, "stated", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select("*", F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest")).select(*columns) \
        .unionByName(revisits.select("*", F.col("full").alias("payload_bytes"), F.col("stated").alias("payload_digest")).select(*columns))
