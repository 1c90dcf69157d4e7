"""Page decoders on literal bodies (made-up feeds for the tests)."""

from feedway.operators import decoders as D
from feedway.operators.pages import decoded

ATOM = """<feed xmlns="http://www.w3.org/2005/Atom"
      xmlns:m="http://schemas.microsoft.com/ado/2007/08/dataservices/metadata"
      xmlns:d="http://schemas.microsoft.com/ado/2007/08/dataservices">
  <entry><content><m:properties>
    <d:RowNum m:type="Edm.Int32">1</d:RowNum>
    <d:Location_x0020_Code> A&amp;B </d:Location_x0020_Code>
    <d:Answer m:null="true"/>
  </m:properties></content></entry>
  <entry><content><m:properties>
    <d:RowNum>2</d:RowNum><d:Location_x0020_Code/><d:Answer>Yes</d:Answer>
  </m:properties></content></entry>
  <entry><id>no content</id></entry>
</feed>"""


def test_atom_records():
    ok, err, recs, _, _ = D.decode_atom_page(ATOM)
    assert ok and err is None
    assert recs == [{"RowNum": "1", "Location Code": " A&B ", "Answer": None},
                    {"RowNum": "2", "Location Code": None, "Answer": "Yes"}]
    assert list(recs[0]) == ["RowNum", "Location Code", "Answer"]


def test_atom_other_prefixes_give_same_rows():
    other = ATOM.replace("xmlns:m=", "xmlns:md=").replace("xmlns:d=", "xmlns:ds=") \
        .replace("<m:", "<md:").replace("</m:", "</md:").replace(" m:", " md:") \
        .replace("<d:", "<ds:").replace("</d:", "</ds:")
    assert D.decode_atom_page(other)[2] == D.decode_atom_page(ATOM)[2]


def test_atom_empty_and_truncated():
    assert D.decode_atom_page('<feed xmlns="http://www.w3.org/2005/Atom"/>')[:3] == (True, None, [])
    ok, err, recs, _, _ = D.decode_atom_page(ATOM[:200])
    assert not ok and recs is None and err.startswith("invalid xml")


def test_json_envelopes_keep_numbers_and_order():
    body = '{"d":{"results":[{"__metadata":{"uri":"u"},"Id":"1","B":15.110650,"N":12345678901234567890.123456789,' \
           '"T":true,"Z":null,"O":{"z":1.50,"a":[1,"x"]}}],"__next":"https://example.test/s/E?p=2"}}'
    ok, _, recs, nxt, delta = D.decode_json_page(body, "odata_v2_json", "https://example.test/s/E")
    assert ok and nxt == "https://example.test/s/E?p=2" and delta is None
    assert recs == [{"__metadata": '{"uri":"u"}', "Id": "1", "B": "15.110650",
                     "N": "12345678901234567890.123456789", "T": "true", "Z": None, "O": '{"z":1.50,"a":[1,"x"]}'}]
    assert list(recs[0]) == ["__metadata", "Id", "B", "N", "T", "Z", "O"]


def test_json_empty_envelopes():
    for body in ["{}", '{"d":null}', '{"d":{"results":[]}}', "[]"]:
        assert D.decode_json_page(body, "odata_v2_json", None)[2] == []
    assert D.decode_json_page('{"d":{"results":[', "odata_sap", None)[0] is False


def test_v4_relative_next_link_and_delta():
    body = '{"value":[{"Id":1}],"@odata.nextLink":"E?p=2"}'
    _, _, recs, nxt, _ = D.decode_json_page(body, "odata_v4_json", "https://example.test/s/E")
    assert recs == [{"Id": "1"}] and nxt == "https://example.test/s/E?p=2"
    body = '{"d":{"results":[],"__delta":"https://example.test/s/E?t=8"}}'
    assert D.decode_json_page(body, "odata_sap", None)[4] == "https://example.test/s/E?t=8"


def test_edmx_properties():
    doc = """<edmx:Edmx xmlns:edmx="http://schemas.microsoft.com/ado/2007/06/edmx"><edmx:DataServices>
      <Schema xmlns="http://schemas.microsoft.com/ado/2008/09/edm">
        <EntityType Name="Data">
          <Property Name="RowNum" Type="Edm.Int32" Nullable="false"/>
          <Property Name="Inspection_x0020_Date" Type="Edm.DateTime"/>
          <Property Name="Token" Type="Edm.Guid"/>
        </EntityType>
        <EntityType Name="Other"><Property Name="Ignored" Type="Edm.String"/></EntityType>
      </Schema></edmx:DataServices></edmx:Edmx>"""
    ok, _, props = D.decode_edmx(doc)
    assert ok
    assert props == [("Data", 1, "RowNum", "Edm.Int32", "false"), ("Data", 2, "Inspection_x0020_Date", "Edm.DateTime", None),
                     ("Data", 3, "Token", "Edm.Guid", None), ("Other", 4, "Ignored", "Edm.String", None)]
    assert D.decode_edmx("<html>")[0] is False


def test_python_gets_few_bodies_at_a_time_and_keeps_member_order(spark):
    pages = spark.createDataFrame([('{"d":{"results":[{"b":1.50,"c":null,"A":"x"}]}}', "odata_sap", None)], "BODY string, FORMAT string, URL string")
    found = decoded(pages).selectExpr("map_keys(_d.records[0]) as names", "map_values(_d.records[0]) as texts")
    assert tuple(found.first()) == (["b", "c", "A"], ["1.50", None, "x"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan  # an Arrow batch has up to 10,000 bodies
