"""reelstate: keep a catalogue of films, series and people current from a stream of JSON events.

The package turns raw event messages into validated bronze rows, keeps the latest
version of every entity however late or often it arrives, fingerprints the text and
credit lists that downstream work depends on, and uses the resulting change sets to
maintain relational tables, a credit graph and text vectors incrementally.

Layout:

* ``functions``  column-level helpers (JSON fields, fingerprints, dates, vectors)
* ``sources``    readers for feeds, landing trees and exported tables
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs and reports composed from the operators
* ``streaming``  Structured Streaming entry points
"""

__version__ = "0.1.0"
