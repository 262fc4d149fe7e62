import sys

from rainfare.cli import main

sys.exit(main())
