"""Helpers for building ZIP archives and XLSX workbooks in memory."""

import io
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook_from_xml(rows_xml, strings_xml=None):
    """Build a workbook with the given rows in its first sheet, which is stored second in the archive."""
    rels = {
        "rId1": ("worksheet", "worksheets/sheet1.xml"),
        "rId2": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    notes_xml = '<row r="1"><c r="K1" t="inlineStr"><is><t>Notes</t></is></c></row>'
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="Runs" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{notes_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    if strings_xml is not None:
        rels["rId3"] = ("sharedStrings", "sharedStrings.xml")
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>'
        )
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in rels.items()
    )
    return make_zip(
        {
            **members,
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        }
    )


def workbook(rows, shared=True):
    """Build a workbook from ``{row number: {column letters: text}}``, with shared or inline strings."""
    texts = sorted({text for cells in rows.values() for text in cells.values()})

    def render_cell(ref, text):
        if shared:
            return f'<c r="{ref}" t="s"><v>{texts.index(text)}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    rows_xml = "".join(
        f'<row r="{row_no}">{"".join(render_cell(f"{letters}{row_no}", text) for letters, text in cells.items())}</row>'
        for row_no, cells in rows.items()
    )
    return workbook_from_xml(
        rows_xml,
        (
            "".join(f"<si><t>{escape(text)}</t></si>" for text in texts)
            if shared
            else None
        ),
    )
