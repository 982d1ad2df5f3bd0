from orderloom.cli import main

raise SystemExit(main())
