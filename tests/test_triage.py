import io
import os
import json
import zipfile

from lakeworks.functions import documents


class FakeTransport:
    """Replays a fixed list of responses; made up for the test."""

    def __init__(self, responses):
        self.responses = list(responses)

    def __call__(self, url):
        r = self.responses.pop(0)
        if isinstance(r, Exception):
            raise r
        return r


def test_docx_and_xlsx_extractors():
    # Minimal made-up documents.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("word/document.xml",
                    '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
                    "<w:body><w:p><w:r><w:t>Hello</w:t></w:r></w:p><w:p><w:r><w:t>World</w:t></w:r></w:p>"
                    "</w:body></w:document>")
    assert documents.docx_text(buf.getvalue()) == "Hello\nWorld\n"
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>a</t></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<worksheet xmlns="{ns}"><sheetData><row><c t="s"><v>0</v></c><c><v>3</v></c></row>'
                    "</sheetData></worksheet>")
    assert documents.xlsx_text(buf.getvalue()) == "a 3 \n"


def test_thread_ids_come_from_header_fields_only(spark):
    # Made-up headers: folded, in odd case, repeated, and look-alikes in the body.
    raws = [b"message-id:<a@x>\r\nREFERENCES: <b@x><c@x>\r\n\t<d@x>\r\n\r\nReferences: <z@x>", b"\nMessage-ID: <a@x>",
            b"Subject: <s@x>\nX-References: <q@x>\nIn-Reply-To : <B@x> <a b>\n\n", b""]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "msg_id int, raw binary")
    from lakeworks.operators import threads
    got = [r.ids for r in df.orderBy("msg_id").select(threads.thread_ids("raw").alias("ids")).collect()]
    assert got == [["<a@x>", "<b@x>", "<c@x>", "<d@x>"], [], ["<B@x>"], []]
