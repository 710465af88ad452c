-- Handle lines that match no account (null and empty handles included).
SELECT h.line_no, h.handle
FROM handles h
WHERE NOT EXISTS (
  SELECT 1 FROM accounts a
  WHERE h.handle <> '' AND a.screen_name <> ''
    AND translate(h.handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      = translate(a.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
