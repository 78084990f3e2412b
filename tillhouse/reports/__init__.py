"""Questions about the marketplace and its data.

Every report takes a session and ``data_dir``. The folder may hold raw exports, from which the
silver and gold tables are derived on the fly, or a refreshed lake, whose stored tables are read.
Profiles and audits of the exports themselves need the former, as a lake does not keep them.
"""
