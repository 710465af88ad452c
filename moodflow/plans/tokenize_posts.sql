-- Lower-cased word tokens of each message, and the same without stop words.
WITH @messages@
SELECT "partition", "offset",
       list_filter(regexp_split_to_array(lower(tweet), '[^A-Za-z0-9_]'), lambda w: w <> '') AS tokens,
       @filtered_words(tweet)@ AS filtered_words
FROM messages
