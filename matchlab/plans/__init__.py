"""Jobs over a folder of tables, each a function of (spark, base_dir).

``catalog`` loads, checks and publishes the directory and games; ``records``
counts wins and records; ``features`` prepares model inputs; ``training``
fits and evaluates models; ``scoring`` answers prediction requests;
``accounts`` manages accounts, requests and the prediction history.
"""
