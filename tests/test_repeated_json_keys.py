"""JSON objects that hold a key twice are objects like others; the last value counts."""
from lakeworks.streaming import ingest


def test_messages(spark):
    people = spark.createDataFrame([(1, '{"id": 4, "id": 5, "name": "A", "age": 3}')], "msg_offset long, payload string")
    checked = ingest.validate_people(people).first()
    assert checked.valid and (checked.id, checked.name, checked.age) == (5, "A", 3)
    assert tuple(ingest.shape_people(people).first()) == (1, 5, "A", 3)
    event = '{"timestamp": "2024-03-01", "event_type": "x", "event_type": "view", "user_id": 1}'
    events = ingest.validate_events(spark.createDataFrame([(1, event)], "msg_offset long, payload string")).first()
    assert events.reason is None and events.event_type == "view"
