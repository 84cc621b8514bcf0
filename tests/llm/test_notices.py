from tallyspark.llm.licenses import TEMPLATES, scan_licenses


def test_notices_do_not_push_each_other_out(spark):
    notices = {name: text for name, (text, _) in TEMPLATES.items()}
    every = ". ".join(notices.values())
    others = "to any person of this software and source forms conditions charge files work terms public rights "
    texts = [every, notices["apache-2.0"] + ". " + notices["mit"], others * 50 + notices["apache-2.0"] + " " + others * 50]
    frame = spark.createDataFrame([*enumerate(texts), *((i, "work of this and to source") for i in range(3, 40))],
                                  "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) for r in scan_licenses(frame).where("doc_id < 3").collect()}
    assert found[0] >= set(notices)
    assert found[1] == {"apache-2.0", "mit"}
    assert found[2] == {"apache-2.0"}
