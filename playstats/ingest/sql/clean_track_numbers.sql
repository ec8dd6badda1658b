WITH ${staged_steps}
SELECT event_no, f.tracknumber AS given, s.tracknumber FROM staged_fields f JOIN staged s USING (event_no)
