-- Handle lines and the accounts whose screen name equals the handle, ignoring ASCII case.
SELECT h.line_no, h.handle, a.account_id
FROM handles h
JOIN accounts a
  ON translate(h.handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(a.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE h.handle <> '' AND a.screen_name <> ''
