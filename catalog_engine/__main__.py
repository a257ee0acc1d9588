import sys

from catalog_engine.cli import main

sys.exit(main())
